WITH kept AS (
  SELECT *, coalesce(work_type_value, 0) AS v, coalesce(work_type_value * percent_closed_hash, 0) AS c FROM snapshots
  WHERE is_within_analysis AND invalidated_at IS NULL AND work_type_key NOT IN ('mold_remediation', 'rebuild', 'heating')),
span AS (SELECT incident_id, min(the_date) AS lo, max(the_date) AS hi FROM kept GROUP BY 1),
days AS (SELECT incident_id, lo, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM span),
state AS (
  SELECT d.incident_id, d.lo, d.d, k.worksite_id, k.v, k.c,
    row_number() OVER (PARTITION BY d.incident_id, d.d, k.worksite_id, k.work_type_key
                       ORDER BY k.the_date DESC, k.created_at DESC NULLS FIRST, k.snapshot_id DESC) AS n
  FROM days d JOIN kept k ON k.incident_id = d.incident_id AND k.the_date <= d.d)
SELECT incident_id, (d - lo)::INT AS day, count(DISTINCT worksite_id) AS cases, sum(v)::DOUBLE AS total_value,
  sum(c)::DOUBLE AS closed_value, CASE WHEN sum(v) <> 0 THEN sum(c)::DOUBLE / sum(v)::DOUBLE END AS closed_share
FROM state WHERE n = 1 GROUP BY incident_id, d, lo
