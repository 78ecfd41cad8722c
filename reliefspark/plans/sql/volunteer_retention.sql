WITH active AS (
  SELECT work_type_created_by AS u, year(created_at) AS y FROM work_items
  UNION ALL SELECT created_by, year(created_at) FROM call_statuses),
known AS (SELECT u, y FROM active WHERE u IS NOT NULL AND y IS NOT NULL),
cohort AS (SELECT u, min(y) AS c FROM known GROUP BY u),
size AS (SELECT c, count(*) AS n FROM cohort GROUP BY c)
SELECT c AS cohort_year, y - c AS years_later, any_value(n) AS cohort_size, count(DISTINCT u) AS active_volunteers,
  count(DISTINCT u) / any_value(n) AS retention
FROM known JOIN cohort USING (u) JOIN size USING (c) GROUP BY c, y
