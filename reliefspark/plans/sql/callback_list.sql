WITH calls AS (
  SELECT *, id IN (SELECT inbound_id FROM call_statuses WHERE inbound_id IS NOT NULL) AS answered FROM calls_in
  WHERE list_has_any(incident_id, [21, 22]))
SELECT dnis_id, count(DISTINCT session_id) + count(*) FILTER (session_id IS NULL) AS calls, min(created_at) AS waiting_since,
  max(created_at) AS last_call
FROM calls c
WHERE NOT answered AND NOT EXISTS (SELECT 1 FROM calls a WHERE a.dnis_id = c.dnis_id AND a.answered AND a.created_at >= c.created_at)
GROUP BY dnis_id
