-- uses: tasks placements search_hits resource_tasks copies mappings
WITH dated AS (
    SELECT *, try_cast(doc ->> 'created_at' AS DATE) AS day FROM tasks WHERE verdict = 'valid'
), expected AS (
    SELECT task_id, task_type, [project_id, day::VARCHAR] AS stored_key
    FROM dated JOIN placements ON project_id = (doc ->> 'project_id')
    WHERE task_type = 'projects'
    UNION
    SELECT task_id, task_type, [kind, resource_name, day::VARCHAR]
    FROM dated JOIN search_hits
      ON project_id = (doc ->> 'scope') AND kind = upper(doc ->> 'resource_type')
    WHERE task_type = 'resources'
      AND managing_system = if((doc ->> 'is_transferred') = 'true', 'TARGET', 'SOURCE')
      AND (kind = 'ENTRY_GROUP' OR is_publicly_readable = ((doc ->> 'is_public') = 'true'))
    UNION
    SELECT task_id, task_type, [kind, resource_name] FROM resource_tasks
    WHERE task_type = 'names'
      AND (wanted IN (FROM copies) OR (wanted || '_' || location) IN (FROM copies))
    UNION
    SELECT task_id, task_type,
           [if((resource ->> 'system') = 'SOURCE', resource_name, wanted), resource ->> 'system']
    FROM resource_tasks WHERE task_type = 'policies'
), present AS (
    SELECT 'projects' AS task_type, [project_id, created_at::VARCHAR] AS stored_key, true AS found
    FROM project_snapshots
    UNION SELECT 'resources', ['ENTRY_GROUP', resource_name, created_at::VARCHAR], true
          FROM entry_group_snapshots
    UNION SELECT 'resources', ['TAG_TEMPLATE', resource_name, created_at::VARCHAR], true
          FROM tag_template_snapshots
    UNION SELECT 'names', [kind, source_resource_name], true FROM mappings
    UNION SELECT 'policies', [resource_name, policy_system], true FROM iam_policies
)
SELECT task_id, task_type, count(*) AS expected_count, count(*) - count(found) AS missing_count
FROM expected LEFT JOIN present USING (task_type, stored_key)
GROUP BY ALL HAVING missing_count > 0
