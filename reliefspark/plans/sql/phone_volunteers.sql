-- Top 7 volunteers by call handlings between 2024-09-24 and 2024-10-08 (exclusive).
WITH c AS (
    SELECT created_by AS user_id, COUNT(*) AS call_count FROM call_statuses
    WHERE created_at > TIMESTAMP '2024-09-24 00:00:00' AND created_at < TIMESTAMP '2024-10-08 00:00:00'
      AND created_by IS NOT NULL
    GROUP BY created_by
    ORDER BY call_count DESC, user_id LIMIT 7
)
SELECT c.call_count, c.user_id, u.first_name, u.last_name, o.name
FROM c LEFT JOIN users u ON u.id = c.user_id LEFT JOIN organizations o ON o.id = u.organization_id
ORDER BY c.call_count DESC, c.user_id
