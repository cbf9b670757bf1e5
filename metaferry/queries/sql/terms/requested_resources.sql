-- uses: resource_tasks live_resources
SELECT task_type, kind, resource_name, is_public, is_transferred, count(*) AS n
FROM resource_tasks LEFT JOIN live_resources USING (kind, resource_name)
GROUP BY ALL
