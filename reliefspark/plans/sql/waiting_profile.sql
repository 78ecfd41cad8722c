-- Dense 60-day waiting histogram with capped day-0 height and rounded peak.
WITH q AS ({{days_waiting}}),
d AS (
    SELECT CAST(g.day AS INTEGER) AS day, COALESCE(q.count, 0) AS count FROM range(0, 60) g(day)
    LEFT JOIN q ON q.day = g.day
), s AS (
    SELECT (SELECT count FROM d ORDER BY count DESC LIMIT 1 OFFSET 1) AS second,
        CAST(round_even(MAX(count), -2) AS BIGINT) AS peak FROM d
)
SELECT d.day, CAST(d.count AS BIGINT) AS count,
    CAST(CASE WHEN d.day = 0 AND s.second > 0 THEN FLOOR(1.1 * s.second) ELSE d.count END AS BIGINT) AS display_count,
    s.peak
FROM d, s ORDER BY d.day
