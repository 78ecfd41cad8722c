-- Value of closed work on period cases, total and per day, as short money.
WITH t AS (
    SELECT id, start_at, timezone FROM incidents WHERE id IN (21, 22)
), fc AS (
    SELECT incident_id, MIN(created_at) AS first_at FROM worksites
    WHERE incident_id IN (21, 22) AND invalidated_at IS NULL GROUP BY incident_id
), per AS (
    SELECT CASE WHEN fc.first_at IS NULL
             THEN CAST((t.start_at AT TIME ZONE 'UTC') AT TIME ZONE t.timezone AS DATE)
             ELSE GREATEST(CAST((t.start_at AT TIME ZONE 'UTC') AT TIME ZONE t.timezone AS DATE),
                           CAST((fc.first_at AT TIME ZONE 'UTC') AT TIME ZONE t.timezone AS DATE)) END AS ps
    FROM t LEFT JOIN fc ON fc.incident_id = t.id
), p AS (
    SELECT MIN(ps) AS lo, CAST(MAX(ps) + INTERVAL 59 DAY AS DATE) AS hi FROM per
), cases AS (
    SELECT w.id FROM worksites w JOIN t ON t.id = w.incident_id, p
    WHERE w.invalidated_at IS NULL
      AND CAST((w.created_at AT TIME ZONE 'UTC') AT TIME ZONE t.timezone AS DATE) BETWEEN p.lo AND p.hi
), v AS (
    SELECT SUM(wt.commercial_value * st.completed_by_anybody) AS v
    FROM cases c JOIN work_items i ON i.worksite_id = c.id AND i.invalidated_at IS NULL
    LEFT JOIN work_types wt ON wt.key = i.work_type_key
    LEFT JOIN work_statuses st ON st.status = i.status_key
), amounts AS (
    SELECT CAST(v.v AS DECIMAL(38, 6)) AS total,
        CAST(v.v AS DECIMAL(38, 6)) / (p.hi - p.lo + 1) AS daily
    FROM v, p
), fmt AS (
    SELECT 1 AS sort_order, 'Commercial Value of Volunteer Services' AS stat_name, total AS a FROM amounts
    UNION ALL
    SELECT 2, 'Commercial Value of Volunteer Services Daily', daily FROM amounts
)
SELECT CAST(sort_order AS INTEGER) AS sort_order, stat_name,
    CASE WHEN a >= 1000000 THEN '$' || CAST(ROUND(a * 0.000001, 1) AS VARCHAR) || 'M'
         WHEN a >= 1000 THEN '$' || CAST(ROUND(a * 0.001, 1) AS VARCHAR) || 'k'
         WHEN a IS NOT NULL THEN '$' || format('{:,}', CAST(ROUND(a) AS BIGINT)) END AS value
FROM fmt ORDER BY sort_order
