-- Top 20 organisations by handlings of the targets' inbound calls.
WITH h AS (
    SELECT s.* FROM call_statuses s
    WHERE s.inbound_id IN (SELECT id FROM calls_in WHERE list_has_any(incident_id, [21, 22]))
), named AS (
    SELECT o.name FROM h LEFT JOIN users u ON u.id = h.created_by LEFT JOIN organizations o ON o.id = u.organization_id
), c AS (
    SELECT name, COUNT(*) AS call_count FROM named GROUP BY name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY call_count DESC, name ASC NULLS LAST) AS INTEGER) AS rank, name, call_count
FROM c ORDER BY call_count DESC, name ASC NULLS LAST LIMIT 20
