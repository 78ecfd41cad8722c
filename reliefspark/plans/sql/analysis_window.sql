-- Dates covered by the stored analysis flag, per target and overall.
WITH r AS (
    SELECT incident_id, the_date FROM snapshots
    WHERE incident_id IN (21, 22) AND is_within_analysis AND the_date IS NOT NULL
)
SELECT incident_id, MIN(the_date) AS first_date, MAX(the_date) AS last_date,
    COUNT(DISTINCT the_date) AS distinct_dates,
    CAST(MAX(the_date) - MIN(the_date) + 1 AS INTEGER) AS span_days
FROM r GROUP BY incident_id
UNION ALL
SELECT NULL, MIN(the_date), MAX(the_date), COUNT(DISTINCT the_date), CAST(MAX(the_date) - MIN(the_date) + 1 AS INTEGER)
FROM r HAVING COUNT(*) > 0
