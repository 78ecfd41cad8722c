-- Per incident of the target's group (all incidents, retired ones too;
-- targets merged under the earliest target): live cases, summed and mean
-- case closure ratios, start year and rank of the start date within group
-- and year. A case's ratio is its live items' closed value over their total
-- value (missing lookups count zero); a case with no items has no ratio, one
-- whose items are all withdrawn is left out.
WITH grp AS (
    SELECT 'tornado' AS t, 'Tornado' AS g UNION ALL SELECT 'hurricane', 'Hurricanes & Tropical Storms' UNION ALL
    SELECT 'tropical_storm', 'Hurricanes & Tropical Storms' UNION ALL SELECT 'wind', 'Severe Weather' UNION ALL
    SELECT 'hail', 'Severe Weather' UNION ALL SELECT 'flood_tornado_wind', 'Severe Weather' UNION ALL
    SELECT 'flood_tstorm', 'Severe Weather' UNION ALL SELECT 'snow', 'Snow & Ice' UNION ALL
    SELECT 'ice_storm', 'Snow & Ice' UNION ALL SELECT 'fire', 'Fire' UNION ALL SELECT 'rebuild', 'Rebuild' UNION ALL
    SELECT 'earthquake', 'Earthquake & Volcano' UNION ALL SELECT 'volcano', 'Earthquake & Volcano' UNION ALL
    SELECT 'flood', 'Flood' UNION ALL SELECT 'mudslide', 'Flood' UNION ALL
    SELECT 'contaminated_water', 'Other' UNION ALL SELECT 'virus', 'Other'
), inc AS (
    SELECT i.*, COALESCE(grp.g, 'Unknown') AS g FROM incidents i LEFT JOIN grp ON grp.t = i.incident_type
), tgt AS (
    SELECT * FROM inc WHERE id IN (21, 22) ORDER BY start_at, id LIMIT 1
), entries AS (
    SELECT inc.id,
        CASE WHEN inc.id IN (21, 22) THEN tgt.id ELSE inc.id END AS entry,
        CASE WHEN inc.id IN (21, 22) THEN tgt.name ELSE inc.name END AS name,
        CASE WHEN inc.id IN (21, 22) THEN tgt.short_name ELSE inc.short_name END AS short_name,
        CASE WHEN inc.id IN (21, 22) THEN tgt.g ELSE inc.g END AS g,
        CASE WHEN inc.id IN (21, 22) THEN tgt.start_at ELSE inc.start_at END AS start_at
    FROM inc, tgt
    WHERE inc.id IN (21, 22) OR inc.g = tgt.g
), items AS (
    SELECT i.worksite_id,
        COUNT(*) FILTER (WHERE i.invalidated_at IS NULL) AS n_live,
        SUM(COALESCE(wt.commercial_value * ws.completed_by_anybody, 0)) FILTER (WHERE i.invalidated_at IS NULL) AS closed,
        SUM(COALESCE(wt.commercial_value, 0)) FILTER (WHERE i.invalidated_at IS NULL) AS total
    FROM (SELECT DISTINCT ON (id) * FROM work_items) i
    LEFT JOIN work_types wt ON wt.key = i.work_type_key
    LEFT JOIN work_statuses ws ON ws.status = i.status_key
    GROUP BY i.worksite_id
), ratios AS (
    SELECT w.id, w.incident_id,
        CASE WHEN it.total <> 0 THEN CAST(it.closed AS DOUBLE) / CAST(it.total AS DOUBLE) END AS ratio
    FROM worksites w LEFT JOIN items it ON it.worksite_id = w.id
    WHERE w.invalidated_at IS NULL AND (it.n_live IS NULL OR it.n_live > 0)
), per AS (
    SELECT e.entry, e.name, e.short_name, e.g, e.start_at,
        COUNT(r.id) AS total_cases, SUM(r.ratio) AS closed_cases, AVG(r.ratio) AS mean_ratio
    FROM ratios r JOIN entries e ON e.id = r.incident_id
    GROUP BY e.entry, e.name, e.short_name, e.g, e.start_at
)
SELECT name AS incident_name, short_name AS incident_short_name, g AS incident_type, total_cases,
    closed_cases,
    -- Percentage of the mean ratio, half up at two places of its shortest decimal form.
    CONCAT(CAST(ROUND(CAST(CAST(mean_ratio * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(38, 2)), '%') AS pct_closed,
    CAST(start_at AS DATE) AS start_date, CAST(year(start_at) AS INTEGER) AS x_axis,
    CAST(RANK() OVER (PARTITION BY g, year(start_at) ORDER BY CAST(start_at AS DATE)) AS INTEGER) AS incident_order
FROM per
ORDER BY x_axis, incident_order, incident_name
