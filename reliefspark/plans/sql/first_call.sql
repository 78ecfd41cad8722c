-- Earliest call handling ever recorded.
SELECT MIN(created_at) AS created_at FROM call_statuses
