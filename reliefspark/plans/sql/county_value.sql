-- Exact closed / open value per county (else city) and work type.
WITH live AS (
    SELECT *, RIGHT(COALESCE(home_local_division_name, home_city_name), 2) AS state,
        COALESCE(home_local_division_name, home_city_name) AS name
    FROM snapshots
    WHERE incident_id IN (21, 22) AND is_within_analysis AND invalidated_at IS NULL
      AND work_type_key IS NOT NULL
      AND work_type_key NOT IN ('mold_remediation', 'rebuild', 'heating', 'shopping', 'report')
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY worksite_id, work_type_key, name
        ORDER BY the_date DESC, created_at DESC NULLS FIRST, snapshot_id DESC) AS rn
    FROM live WHERE state IN ('MO', 'KY', 'TX')
), agg AS (
    SELECT state, name, work_type_key,
        SUM(work_type_value * percent_closed_hash) AS cv,
        SUM(CASE WHEN wwwtsp_claimed_by IS NOT NULL THEN work_type_value * (1 - percent_closed_hash) END) AS oc,
        SUM(CASE WHEN wwwtsp_claimed_by IS NULL THEN work_type_value * (1 - percent_closed_hash) END) AS ou
    FROM ranked WHERE rn = 1 GROUP BY ALL
), ids AS (
    SELECT name, COALESCE(MIN(id) FILTER (WHERE type_id = 1), MIN(id) FILTER (WHERE type_id = 2)) AS location_id
    FROM locations WHERE type_id IN (1, 2) GROUP BY name
)
SELECT a.state, a.name, i.location_id, a.work_type_key,
    COALESCE(CAST(a.cv AS DOUBLE), 0) AS closed_commercial_value,
    COALESCE(CAST(a.oc AS DOUBLE), 0) AS open_claimed_value,
    COALESCE(CAST(a.ou AS DOUBLE), 0) AS open_unclaimed_value
FROM agg a LEFT JOIN ids i USING (name)
ORDER BY 1, 2, 4
