WITH periods AS (
  SELECT p.incident_id, p.start_at, p.end_at, i.timezone FROM hotline_periods p JOIN incidents i ON i.id = p.incident_id
  WHERE p.end_at > p.start_at AND i.timezone IS NOT NULL),
-- Between two neighbouring marks, a hotline is open all the time or never, and the local hour stays the same.
marks AS (
  SELECT incident_id, timezone, unnest([start_at, end_at]) AS ts FROM periods
  UNION SELECT incident_id, timezone, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, start_at), end_at, INTERVAL 15 MINUTE))
  FROM periods),
pieces AS (SELECT *, lead(ts) OVER (PARTITION BY incident_id ORDER BY ts) AS until FROM marks),
opened AS (
  SELECT *, timezone(timezone, timezone('UTC', ts)) AS here FROM pieces x
  WHERE EXISTS (SELECT 1 FROM periods p WHERE p.incident_id = x.incident_id AND p.start_at <= x.ts AND x.until <= p.end_at)),
hours AS (
  SELECT incident_id, isodow(here)::INT AS weekday, hour(here)::INT AS hour, sum(date_diff('microsecond', ts, until)) / 3600000000.0 AS open_hours
  FROM opened GROUP BY ALL),
taken AS (
  SELECT o.incident_id, isodow(o.here)::INT AS weekday, hour(o.here)::INT AS hour, count(DISTINCT c.session_id) AS calls
  FROM opened o JOIN (SELECT session_id, created_at, unnest(incident_id) AS incident_id FROM calls_in) c
    ON c.incident_id = o.incident_id AND c.created_at >= o.ts AND c.created_at < o.until
  GROUP BY ALL)
SELECT incident_id, weekday, hour, open_hours, coalesce(calls, 0) AS calls, coalesce(calls, 0) / open_hours AS calls_per_open_hour
FROM hours LEFT JOIN taken USING (incident_id, weekday, hour)
