-- Six fixed work-type rows per county or city for publishing sheets.
WITH q AS ({{county_value}}),
k AS (
    SELECT * FROM (VALUES (1, 'trees'), (2, 'debris'), (3, 'muck_out'), (4, 'fence'), (5, 'tarp'), (6, 'other'))
        v(sort_order, work_type_key)
), areas AS (SELECT DISTINCT location_id, name FROM q),
f AS (
    SELECT location_id, name, work_type_key, SUM(closed_commercial_value) AS c, SUM(open_claimed_value) AS oc,
        SUM(open_unclaimed_value) AS ou
    FROM q GROUP BY ALL
)
SELECT translate(COALESCE(CAST(a.location_id AS VARCHAR), '') || '_' || a.name || '_value', '/ ', '__') AS asset_name,
    a.location_id, a.name, CAST(k.sort_order AS INTEGER) AS sort_order, k.work_type_key,
    COALESCE(f.c, 0) AS closed_commercial_value, COALESCE(f.oc, 0) AS open_claimed_value,
    COALESCE(f.ou, 0) AS open_unclaimed_value
FROM areas a CROSS JOIN k
LEFT JOIN f ON f.location_id IS NOT DISTINCT FROM a.location_id AND f.name = a.name AND f.work_type_key = k.work_type_key
ORDER BY a.location_id, a.name, k.sort_order
