-- Slope of the decile percentages on their position, and its class.
WITH bins AS ({{complete_svi_bins}}),
pts AS (
    SELECT CAST(regexp_extract(svi_bin, '^([0-9.]+)', 1) AS DOUBLE) AS lo,
        TRY_CAST(regexp_extract(percentage, '^(-?[0-9]+(\.[0-9]+)?)%$', 1) AS DOUBLE) AS y
    FROM bins
), usable AS (
    SELECT y, CAST(ROW_NUMBER() OVER (ORDER BY lo) - 1 AS DOUBLE) AS x FROM pts WHERE y IS NOT NULL
), fit AS (SELECT ROUND(COALESCE(REGR_SLOPE(y, x), 0), 3) AS slope FROM usable)
SELECT slope, CASE WHEN slope > 2 THEN 'increasing' WHEN slope < -2 THEN 'decreasing' ELSE 'balanced' END AS trend
FROM fit
