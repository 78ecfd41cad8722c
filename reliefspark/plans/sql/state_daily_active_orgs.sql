-- Per listed state (MO, KY, TX): distinct organisations active on each live
-- snapshot date of the targets. Reporters and claimers count only in the
-- state of the case (end of its county name, else of its city name); work-item
-- authors and call takers count in every listed state.
WITH live AS (
    SELECT * FROM snapshots WHERE incident_id IN (21, 22) AND is_within_analysis AND invalidated_at IS NULL
), states AS (
    SELECT * FROM (VALUES ('MO'), ('KY'), ('TX')) s(state)
), win AS (
    SELECT MIN(the_date) AS lo, MAX(the_date) AS hi FROM snapshots
    WHERE incident_id IN (21, 22) AND is_within_analysis
), t AS (
    SELECT id, timezone FROM incidents WHERE id IN (21, 22)
), user_acts AS (
    SELECT i.work_type_created_by AS user_id, CAST((i.created_at AT TIME ZONE 'UTC') AT TIME ZONE t.timezone AS DATE) AS d
    FROM work_items i JOIN t ON t.id = i.incident_id
    UNION ALL
    SELECT c.created_by, CAST((c.created_at AT TIME ZONE 'UTC') AT TIME ZONE t.timezone AS DATE)
    FROM (SELECT created_by, created_at, unnest(incident_id) AS iid FROM calls_in) c JOIN t ON t.id = c.iid
), located AS (
    SELECT *, right(coalesce(home_local_division_name, home_city_name), 2) AS state FROM live
), acts AS (
    SELECT state, the_date AS d, ww_reported_by AS org FROM located WHERE state IN (SELECT state FROM states)
    UNION ALL SELECT state, the_date, wwwtsp_claimed_by FROM located WHERE state IN (SELECT state FROM states)
    UNION ALL SELECT s.state, ua.d, u.organization_id FROM user_acts ua JOIN users u ON u.id = ua.user_id, win, states s
              WHERE ua.d BETWEEN win.lo AND win.hi
), counts AS (
    SELECT state, d, COUNT(DISTINCT org) AS n FROM acts WHERE org IS NOT NULL AND org <> 89 GROUP BY state, d
)
SELECT s.state, dates.d AS creation_date, COALESCE(counts.n, 0) AS organizations
FROM states s CROSS JOIN (SELECT DISTINCT the_date AS d FROM live) dates
LEFT JOIN counts ON counts.state = s.state AND counts.d = dates.d
ORDER BY 1, 2
