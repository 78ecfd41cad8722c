-- Distinct calls per year over peer incidents of the target's group, in thousands.
WITH grp AS (
    SELECT 'tornado' AS t, 'Tornado' AS g UNION ALL SELECT 'hurricane', 'Hurricanes' UNION ALL
    SELECT 'tropical_storm', 'Hurricanes' UNION ALL SELECT 'wind', 'Severe' UNION ALL SELECT 'hail', 'Severe' UNION ALL
    SELECT 'flood_tornado_wind', 'Severe' UNION ALL SELECT 'flood_tstorm', 'Severe' UNION ALL
    SELECT 'snow', 'Snow' UNION ALL SELECT 'ice_storm', 'Snow' UNION ALL SELECT 'fire', 'Fire' UNION ALL
    SELECT 'rebuild', 'Rebuild' UNION ALL SELECT 'earthquake', 'Quake' UNION ALL SELECT 'volcano', 'Quake' UNION ALL
    SELECT 'flood', 'Flood' UNION ALL SELECT 'mudslide', 'Flood' UNION ALL
    SELECT 'contaminated_water', 'Other' UNION ALL SELECT 'virus', 'Other'
), inc AS (
    SELECT i.*, COALESCE(grp.g, 'Unknown') AS g FROM incidents i LEFT JOIN grp ON grp.t = i.incident_type
), tgt AS (
    SELECT * FROM inc WHERE id IN (21, 22) ORDER BY start_at, id LIMIT 1
), peers AS (
    SELECT inc.id FROM inc, tgt WHERE inc.invalidated_at IS NULL AND inc.g = tgt.g AND inc.start_at <= tgt.start_at
), matched AS (
    SELECT c.session_id, c.created_at FROM calls_in c
    WHERE EXISTS (SELECT 1 FROM peers WHERE list_contains(c.incident_id, peers.id))
)
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(ROUND(COUNT(DISTINCT session_id) / 1000.0, 1) AS DOUBLE) AS phone_calls
FROM matched GROUP BY 1 ORDER BY 1
