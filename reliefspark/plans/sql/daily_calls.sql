-- Distinct calls per local day over the overall reporting period.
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
), dated AS (
    SELECT c.session_id, CAST((c.created_at AT TIME ZONE 'UTC') AT TIME ZONE t.timezone AS DATE) AS d
    FROM calls_in c, t
    WHERE list_has_any(c.incident_id, [21, 22])
), counts AS (
    SELECT d, COUNT(DISTINCT session_id) AS n FROM dated GROUP BY d
)
SELECT CAST(g.d AS DATE) AS creation_date, COALESCE(counts.n, 0) AS phone_calls
FROM p, generate_series(p.lo, p.hi, INTERVAL 1 DAY) g(d)
LEFT JOIN counts ON counts.d = CAST(g.d AS DATE)
ORDER BY 1
