-- Per state running case-status totals over the state's own cohort dates.
WITH q AS ({{state_cases_by_status}})
SELECT state, creation_date,
    SUM(closed) OVER (PARTITION BY state ORDER BY creation_date) AS closed,
    SUM(open_claimed) OVER (PARTITION BY state ORDER BY creation_date) AS open_claimed,
    SUM(open_unclaimed) OVER (PARTITION BY state ORDER BY creation_date) AS open_unclaimed
FROM q ORDER BY state, creation_date
