-- Work-item versions with exact copies collapsed.
SELECT DISTINCT id, worksite_id, incident_id, work_type_key, status_key, work_type_claimed_by,
    work_type_created_by, created_at, invalidated_at
FROM work_items
