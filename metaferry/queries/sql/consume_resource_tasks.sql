-- uses: tasks search_hits
SELECT DISTINCT h.* EXCLUDE (live_name), try_cast(doc ->> 'created_at' AS DATE) AS created_at
FROM tasks JOIN search_hits h
  ON project_id = (doc ->> 'scope') AND kind = upper(doc ->> 'resource_type')
WHERE task_type = 'resources' AND verdict = 'valid'
  AND managing_system = if((doc ->> 'is_transferred') = 'true', 'TARGET', 'SOURCE')
  AND (kind = 'ENTRY_GROUP' OR is_publicly_readable = ((doc ->> 'is_public') = 'true'))
