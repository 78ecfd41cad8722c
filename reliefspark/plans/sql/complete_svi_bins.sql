-- Exactly ten SVI deciles, highest first, gaps as 0%.
WITH q AS ({{needs_met_by_svi}}),
labels AS (
    SELECT b, printf('%.1f - %.1f', b / 10.0, (b + 1) / 10.0) AS svi_bin FROM range(0, 10) r(b)
)
SELECT l.svi_bin, COALESCE(q.percentage, '0%') AS percentage
FROM labels l LEFT JOIN q USING (svi_bin) ORDER BY l.b DESC
