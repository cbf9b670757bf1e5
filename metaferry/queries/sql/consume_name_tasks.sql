-- uses: resource_tasks copies
SELECT resource_type, project_id, location, resource_id, target_resource_name,
       if(target_resource_name IS NULL, 'not_found', 'processed') AS outcome, count(*) AS task_count
FROM (
    SELECT t.*, coalesce(direct.copy_name, suffixed.copy_name) AS target_resource_name
    FROM resource_tasks t
    LEFT JOIN copies direct ON direct.copy_name = wanted
    LEFT JOIN copies suffixed ON suffixed.copy_name = wanted || '_' || location
    WHERE task_type = 'names'
)
GROUP BY ALL
