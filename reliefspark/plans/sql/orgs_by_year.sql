-- Approved live deployments per year to live incidents of the target's group.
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
), counted AS (
    SELECT year(d.approved_at) AS y, COUNT(*) AS n FROM deployments d
    JOIN inc ON inc.id = d.incident_id JOIN tgt ON inc.g = tgt.g
    WHERE d.approved_at IS NOT NULL AND d.invalidated_at IS NULL AND inc.invalidated_at IS NULL
    GROUP BY 1
), yrs AS (
    SELECT MIN(year(approved_at)) AS lo, MAX(year(approved_at)) AS hi FROM deployments WHERE approved_at IS NOT NULL
)
SELECT CAST(g.y AS INTEGER) AS year, COALESCE(counted.n, 0) AS organizations
FROM yrs, range(yrs.lo, yrs.hi + 1) g(y) LEFT JOIN counted ON counted.y = g.y
ORDER BY 1
