-- Daily case-status cohorts within each listed state (MO, KY, TX).
WITH live AS (
    SELECT *, RIGHT(COALESCE(home_local_division_name, home_city_name), 2) AS state FROM snapshots
    WHERE incident_id IN (21, 22) AND is_within_analysis AND invalidated_at IS NULL
), listed AS (
    SELECT * FROM live WHERE state IN ('MO', 'KY', 'TX')
), cohort AS (
    SELECT state, worksite_id, MIN(the_date) AS creation_date FROM listed GROUP BY state, worksite_id
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY state, worksite_id, work_type_key
        ORDER BY the_date DESC, created_at DESC NULLS FIRST, snapshot_id DESC) AS rn
    FROM listed
    WHERE work_type_key IS NOT NULL AND work_type_key NOT IN ('mold_remediation', 'rebuild', 'heating')
), per_case AS (
    SELECT state, worksite_id,
        SUM(work_type_value) AS total,
        SUM(work_type_value * percent_closed_hash) AS closed,
        SUM(CASE WHEN wwwtsp_claimed_by IS NOT NULL THEN work_type_value * (1 - percent_closed_hash) END) AS oc,
        SUM(CASE WHEN wwwtsp_claimed_by IS NULL THEN work_type_value * (1 - percent_closed_hash) END) AS ou
    FROM ranked WHERE rn = 1 GROUP BY state, worksite_id
)
SELECT c.state, c.creation_date,
    COALESCE(SUM(CAST(p.closed AS DOUBLE) / NULLIF(CAST(p.total AS DOUBLE), 0)), 0) AS closed,
    COALESCE(SUM(CAST(p.oc AS DOUBLE) / NULLIF(CAST(p.total AS DOUBLE), 0)), 0) AS open_claimed,
    COALESCE(SUM(CAST(p.ou AS DOUBLE) / NULLIF(CAST(p.total AS DOUBLE), 0)), 0) AS open_unclaimed,
    COALESCE(CAST(SUM(p.closed) AS DOUBLE), 0) AS closed_commercial_value,
    COALESCE(CAST(SUM(p.oc) AS DOUBLE), 0) AS open_claimed_value,
    COALESCE(CAST(SUM(p.ou) AS DOUBLE), 0) AS open_unclaimed_value
FROM cohort c LEFT JOIN per_case p USING (state, worksite_id)
GROUP BY c.state, c.creation_date
ORDER BY c.state, c.creation_date
