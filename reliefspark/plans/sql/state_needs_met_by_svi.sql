-- Share of value closed per SVI decile within each listed state.
WITH live AS (
    SELECT *, RIGHT(COALESCE(home_local_division_name, home_city_name), 2) AS state FROM snapshots
    WHERE incident_id IN (21, 22) AND is_within_analysis AND invalidated_at IS NULL
      AND work_type_key IS NOT NULL AND work_type_key NOT IN ('mold_remediation', 'rebuild', 'heating')
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY state, worksite_id, work_type_key
        ORDER BY the_date DESC, created_at DESC NULLS FIRST, snapshot_id DESC) AS rn
    FROM live WHERE state IN ('MO', 'KY', 'TX')
), binned AS (
    SELECT r.*, CAST(FLOOR(w.svi * 10) AS INTEGER) AS b
    FROM ranked r JOIN worksites w ON w.id = r.worksite_id
    WHERE r.rn = 1 AND w.svi IS NOT NULL
), agg AS (
    SELECT state, b, SUM(work_type_value * percent_closed_hash) AS closed, SUM(work_type_value) AS total
    FROM binned GROUP BY state, b
)
SELECT state, printf('%.1f - %.1f', b / 10.0, (b + 1) / 10.0) AS svi_bin,
    COALESCE(CAST(CAST(ROUND(CASE WHEN total <> 0 THEN closed * 100 / total END) AS BIGINT) AS VARCHAR), '') || '%'
      AS percentage
FROM agg ORDER BY state, b DESC
