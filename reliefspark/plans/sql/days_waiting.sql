-- Whole days from case creation to each live closing item: a wait of 30.4
-- days belongs to day 30; longer and negative waits are left out.
WITH w AS (
    SELECT CAST((MIN(start_at) AT TIME ZONE 'UTC') AT TIME ZONE MIN(timezone) AS DATE) AS s, MIN(timezone) AS tz
    FROM incidents WHERE id IN (21, 22)
), c AS (
    SELECT ws.id, ws.created_at FROM worksites ws, w
    WHERE ws.incident_id IN (21, 22) AND ws.invalidated_at IS NULL
      AND CAST((ws.created_at AT TIME ZONE 'UTC') AT TIME ZONE w.tz AS DATE) BETWEEN w.s AND w.s + 59
), waits AS (
    SELECT (epoch_us(i.created_at) - epoch_us(c.created_at)) / 86400000000.0 AS wait
    FROM c JOIN work_items i ON i.worksite_id = c.id
    WHERE i.invalidated_at IS NULL AND i.status_key LIKE 'closed%'
), d AS (
    SELECT CAST(FLOOR(wait) AS INTEGER) AS day FROM waits WHERE wait >= 0 AND wait < 31
)
SELECT CAST(g.day AS INTEGER) AS day, COUNT(d.day) AS count
FROM range(0, 31) g(day) LEFT JOIN d ON d.day = g.day
GROUP BY g.day ORDER BY g.day
