WITH items AS (SELECT DISTINCT ON (id) * FROM work_items WHERE work_type_key IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY worksite_id, work_type_key ORDER BY created_at, id) AS n FROM items),
-- A claim starts where the version before isn't of the same organisation, and ends before the next other one.
starts AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b ON b.worksite_id = a.worksite_id AND b.work_type_key = a.work_type_key AND b.n = a.n - 1
  WHERE a.work_type_claimed_by IS NOT NULL AND b.work_type_claimed_by IS DISTINCT FROM a.work_type_claimed_by),
ends AS (
  SELECT s.worksite_id, s.work_type_key, s.n, s.work_type_claimed_by AS org, s.created_at AS began, min(o.n) AS next
  FROM starts s LEFT JOIN numbered o ON o.worksite_id = s.worksite_id AND o.work_type_key = s.work_type_key AND o.n > s.n
    AND o.work_type_claimed_by IS DISTINCT FROM s.work_type_claimed_by
  GROUP BY ALL),
claims AS (
  SELECT e.org, e.next, e.began, e.n, min(i.created_at) FILTER (starts_with(i.status_key, 'closed')) AS done
  FROM ends e JOIN numbered i ON i.worksite_id = e.worksite_id AND i.work_type_key = e.work_type_key
    AND i.n >= e.n AND (e.next IS NULL OR i.n < e.next)
  GROUP BY e.worksite_id, e.work_type_key, e.org, e.next, e.began, e.n)
SELECT c.org AS organization_id, any_value(o.name) AS name, count(*) AS claims, count(done) AS finished,
  count(*) FILTER (done IS NULL AND next IS NOT NULL) AS given_up, count(*) FILTER (done IS NULL AND next IS NULL) AS still_open,
  avg(date_diff('microsecond', began, done) / 86400000000.0) AS mean_days
FROM claims c LEFT JOIN organizations o ON o.id = c.org WHERE c.org <> 89 GROUP BY c.org
