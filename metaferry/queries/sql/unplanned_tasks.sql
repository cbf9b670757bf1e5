-- uses: resource_tasks current_resources
SELECT task_id, task_type, kind, resource_name,
       if(is_mapped IS NULL, 'unknown_resource', 'unmapped') AS finding
FROM resource_tasks LEFT JOIN current_resources USING (kind, resource_name)
WHERE task_type IN ('transfer', 'clean_up') AND is_mapped IS NOT TRUE
