-- Work-type summary as counts under the three status headers.
WITH q AS ({{worktype_summary}})
SELECT work_type_key, CAST(closed AS DOUBLE) AS closed, CAST(open_claimed AS DOUBLE) AS open_claimed,
    CAST(open_unclaimed AS DOUBLE) AS open_unclaimed
FROM q
