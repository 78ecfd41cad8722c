-- Running case-status totals over every day of the cohort span.
WITH q AS ({{cases_by_status}}),
b AS (SELECT MIN(creation_date) AS lo, MAX(creation_date) AS hi FROM q),
days AS (SELECT CAST(g.d AS DATE) AS creation_date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)),
f AS (
    SELECT days.creation_date, COALESCE(q.closed, 0) AS c, COALESCE(q.open_claimed, 0) AS oc,
        COALESCE(q.open_unclaimed, 0) AS ou
    FROM days LEFT JOIN q USING (creation_date)
)
SELECT creation_date,
    SUM(c) OVER (ORDER BY creation_date) AS closed,
    SUM(oc) OVER (ORDER BY creation_date) AS open_claimed,
    SUM(ou) OVER (ORDER BY creation_date) AS open_unclaimed
FROM f ORDER BY creation_date
