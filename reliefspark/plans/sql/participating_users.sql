-- Volunteers who wrote the targets' work items or handled their inbound or
-- outbound calls, with organisation, not deleted.
WITH handlers AS (
    SELECT created_by FROM call_statuses
    WHERE inbound_id IN (SELECT id FROM calls_in WHERE list_has_any(incident_id, [21, 22]))
       OR outbound_id IN (SELECT id FROM calls_out WHERE list_has_any(incident_id, [21, 22]))
)
SELECT u.id, u.first_name, u.last_name, u.email, u.organization_id, o.name
FROM users u LEFT JOIN organizations o ON o.id = u.organization_id
WHERE (u.id IN (SELECT work_type_created_by FROM work_items WHERE incident_id IN (21, 22))
       OR u.id IN (SELECT created_by FROM handlers))
  AND u.organization_id IS NOT NULL AND u.is_deleted = FALSE
ORDER BY u.last_name NULLS LAST, u.first_name NULLS LAST, u.id
