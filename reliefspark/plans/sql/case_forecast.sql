WITH n AS (
  SELECT i.id, i.start_at, count(*) FILTER (w.created_at < i.start_at + INTERVAL 14 DAY) AS early,
    count(*) FILTER (w.created_at < i.start_at + INTERVAL 60 DAY) AS late
  FROM incidents i LEFT JOIN worksites w ON w.incident_id = i.id GROUP BY i.id, i.start_at)
SELECT id AS incident_id, early AS cases_so_far,
  (SELECT CASE WHEN count(*) = 0 THEN NULL WHEN sum(o.early) > 0 THEN n.early * sum(o.late)::DOUBLE / sum(o.early)
          ELSE n.early + avg(o.late) END
   FROM n o WHERE o.id <> n.id AND o.start_at + INTERVAL 60 DAY <= n.start_at + INTERVAL 14 DAY) AS expected_cases,
  late AS actual_cases
FROM n
