-- Closed and prorated open value per SVI decile within each listed state.
WITH live AS (
    SELECT *, RIGHT(COALESCE(home_local_division_name, home_city_name), 2) AS state FROM snapshots
    WHERE incident_id IN (21, 22) AND is_within_analysis AND invalidated_at IS NULL
      AND work_type_key IS NOT NULL AND work_type_key NOT IN ('mold_remediation', 'rebuild', 'heating')
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY state, worksite_id, work_type_key
        ORDER BY the_date DESC, created_at DESC NULLS FIRST, snapshot_id DESC) AS rn
    FROM live WHERE state IN ('MO', 'KY', 'TX')
), per_case AS (
    SELECT r.state, CAST(FLOOR(w.svi * 10) AS INTEGER) AS b, r.worksite_id,
        SUM(r.work_type_value) AS total,
        SUM(r.work_type_value * r.percent_closed_hash) AS closed,
        BOOL_OR(r.running_count_claimed_worksite > 0) AS claimed
    FROM ranked r JOIN worksites w ON w.id = r.worksite_id
    WHERE r.rn = 1 AND w.svi IS NOT NULL
    GROUP BY 1, 2, 3
), agg AS (
    SELECT state, b, COUNT(*) AS n, COUNT(*) FILTER (WHERE claimed) AS c,
        COALESCE(SUM(CAST(closed AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0)), 0) AS f,
        SUM(total) AS v, SUM(closed) AS cv
    FROM per_case GROUP BY state, b
)
SELECT state, printf('%.1f - %.1f', b / 10.0, (b + 1) / 10.0) AS svi_bin,
    CAST(cv AS DOUBLE) AS closed_value,
    CAST(v AS DOUBLE) * (c - f) / n AS open_claimed_value,
    CAST(v AS DOUBLE) * (n - c) / n AS open_unclaimed_value
FROM agg ORDER BY state, b DESC
