-- Per-target reporting period (60 days) and the overall span.
WITH t AS (
    SELECT id, start_at, timezone FROM incidents WHERE id IN (21, 22)
), fc AS (
    SELECT incident_id, MIN(created_at) AS first_at FROM worksites
    WHERE incident_id IN (21, 22) AND invalidated_at IS NULL GROUP BY incident_id
), per AS (
    SELECT t.id AS incident_id,
        CASE WHEN fc.first_at IS NULL
             THEN CAST((t.start_at AT TIME ZONE 'UTC') AT TIME ZONE t.timezone AS DATE)
             ELSE GREATEST(CAST((t.start_at AT TIME ZONE 'UTC') AT TIME ZONE t.timezone AS DATE),
                           CAST((fc.first_at AT TIME ZONE 'UTC') AT TIME ZONE t.timezone AS DATE)) END AS period_start
    FROM t LEFT JOIN fc ON fc.incident_id = t.id
)
SELECT incident_id, period_start, CAST(period_start + INTERVAL 59 DAY AS DATE) AS period_end FROM per
UNION ALL
SELECT NULL, MIN(period_start), CAST(MAX(period_start) + INTERVAL 59 DAY AS DATE) FROM per
HAVING MIN(period_start) IS NOT NULL
