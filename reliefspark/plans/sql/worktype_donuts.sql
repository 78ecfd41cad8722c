-- Three status rows per charted work type.
WITH q AS ({{worktype_summary}})
SELECT work_type_key, 'closed' AS status, closed AS count FROM q
WHERE work_type_key NOT IN ('mold_remediation', 'rebuild', 'shopping', 'report')
UNION ALL
SELECT work_type_key, 'open_claimed', open_claimed FROM q
WHERE work_type_key NOT IN ('mold_remediation', 'rebuild', 'shopping', 'report')
UNION ALL
SELECT work_type_key, 'open_unclaimed', open_unclaimed FROM q
WHERE work_type_key NOT IN ('mold_remediation', 'rebuild', 'shopping', 'report')
