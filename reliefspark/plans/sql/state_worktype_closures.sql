-- Per listed state: closures within the state on the incident-wide grid.
WITH live AS (
    SELECT *, RIGHT(COALESCE(home_local_division_name, home_city_name), 2) AS state FROM snapshots
    WHERE incident_id IN (21, 22) AND is_within_analysis AND invalidated_at IS NULL
      AND work_type_key IS NOT NULL AND work_type_key NOT IN ('mold_remediation', 'rebuild', 'heating')
), daily_all AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY worksite_id, work_type_key, the_date
            ORDER BY created_at DESC NULLS FIRST, snapshot_id DESC) AS rn
        FROM live) WHERE rn = 1
), daily AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY state, worksite_id, work_type_key, the_date
            ORDER BY created_at DESC NULLS FIRST, snapshot_id DESC) AS rn2
        FROM live WHERE state IN ('MO', 'KY', 'TX')) WHERE rn2 = 1
), shares AS (
    SELECT state, the_date, work_type_key,
        CAST(work_type_value * percent_closed_hash AS DOUBLE)
          / NULLIF(CAST(SUM(work_type_value) OVER (PARTITION BY state, worksite_id, the_date) AS DOUBLE), 0) AS share
    FROM daily
), facts AS (
    SELECT state, the_date, work_type_key, SUM(share) AS closed_cases FROM shares GROUP BY ALL
), grid AS (
    SELECT s.state, d.the_date, w.work_type_key
    FROM (VALUES ('MO'), ('KY'), ('TX')) s(state),
         (SELECT DISTINCT the_date FROM daily_all) d, (SELECT DISTINCT work_type_key FROM daily_all) w
)
SELECT g.state, g.the_date AS creation_date, g.work_type_key, COALESCE(f.closed_cases, 0) AS closed_cases
FROM grid g LEFT JOIN facts f USING (state, the_date, work_type_key)
ORDER BY 1, 2, 3
