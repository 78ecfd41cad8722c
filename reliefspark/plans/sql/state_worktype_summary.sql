-- Latest per-type split of counts and values within each listed state.
WITH live AS (
    SELECT *, RIGHT(COALESCE(home_local_division_name, home_city_name), 2) AS state FROM snapshots
    WHERE incident_id IN (21, 22) AND is_within_analysis AND invalidated_at IS NULL
      AND work_type_key IS NOT NULL AND work_type_key NOT IN ('mold_remediation', 'rebuild', 'heating')
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY state, worksite_id, work_type_key
        ORDER BY the_date DESC, created_at DESC NULLS FIRST, snapshot_id DESC) AS rn
    FROM live WHERE state IN ('MO', 'KY', 'TX')
), agg AS (
    SELECT state, work_type_key, COUNT(*) AS n,
        COUNT(*) FILTER (WHERE percent_closed_hash = 1) AS n_closed,
        COUNT(*) FILTER (WHERE running_count_claimed_worksite > 0) AS n_claimed,
        SUM(work_type_value) AS v,
        SUM(work_type_value * percent_closed_hash) AS cv
    FROM ranked WHERE rn = 1 GROUP BY state, work_type_key
)
SELECT state, work_type_key,
    CAST(n_closed AS BIGINT) AS closed,
    CAST(n_claimed - n_closed AS BIGINT) AS open_claimed,
    CAST(n - n_claimed AS BIGINT) AS open_unclaimed,
    CAST(cv AS DOUBLE) AS closed_commercial_value,
    CAST(v AS DOUBLE) * (n_claimed - n_closed) / n AS open_claimed_value,
    CAST(v AS DOUBLE) * (n - n_claimed) / n AS open_unclaimed_value
FROM agg ORDER BY state, closed_commercial_value DESC NULLS LAST, work_type_key
