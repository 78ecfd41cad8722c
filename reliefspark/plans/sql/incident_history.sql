-- Live cases per live incident of the target's group, targets merged.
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
), entries AS (
    SELECT inc.id,
        CASE WHEN inc.id IN (21, 22) THEN tgt.id ELSE inc.id END AS entry,
        CASE WHEN inc.id IN (21, 22) THEN COALESCE(tgt.short_name, '') || ' ' || CAST(year(tgt.start_at) AS VARCHAR)
             ELSE COALESCE(inc.short_name, '') || ' ' || CAST(year(inc.start_at) AS VARCHAR) END AS label
    FROM inc, tgt
    WHERE inc.id IN (21, 22) OR (inc.invalidated_at IS NULL AND inc.g = tgt.g)
)
SELECT e.label AS incident_short_name, COUNT(*) AS total_cases
FROM entries e JOIN worksites w ON w.incident_id = e.id AND w.invalidated_at IS NULL
GROUP BY e.entry, e.label
ORDER BY total_cases
