-- "<total> Cases <pct>% complete" per charted work type.
WITH q AS ({{worktype_summary}}),
t AS (
    SELECT work_type_key, closed, CAST(closed + open_claimed + open_unclaimed AS DOUBLE) AS total FROM q
    WHERE work_type_key NOT IN ('mold_remediation', 'rebuild', 'shopping', 'report')
)
SELECT work_type_key,
    CAST(CAST(trunc(total) AS BIGINT) AS VARCHAR) || ' Cases '
      || CAST(CAST(CASE WHEN total = 0 THEN 0 ELSE round_even(closed / total * 100, 0) END AS BIGINT) AS VARCHAR)
      || '% complete' AS caption
FROM t
