-- Distinct organisations active on each live snapshot date of the targets:
-- case reporters and claimers, and organisations of users who wrote work
-- items (any version) or took inbound calls, by local date within the stored
-- analysis window. The service account (89) is left out.
WITH live AS (
    SELECT * FROM snapshots WHERE incident_id IN (21, 22) AND is_within_analysis AND invalidated_at IS NULL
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
), acts AS (
    SELECT the_date AS d, ww_reported_by AS org FROM live
    UNION ALL SELECT the_date, wwwtsp_claimed_by FROM live
    UNION ALL SELECT ua.d, u.organization_id FROM user_acts ua JOIN users u ON u.id = ua.user_id, win
              WHERE ua.d BETWEEN win.lo AND win.hi
), counts AS (
    SELECT d, COUNT(DISTINCT org) AS n FROM acts WHERE org IS NOT NULL AND org <> 89 GROUP BY d
)
SELECT dates.d AS creation_date, COALESCE(counts.n, 0) AS organizations
FROM (SELECT DISTINCT the_date AS d FROM live) dates LEFT JOIN counts ON counts.d = dates.d
ORDER BY 1
