-- uses: tasks placements
SELECT t.*, ancestry
FROM (
    SELECT doc ->> 'project_id' AS project_id, try_cast(doc ->> 'created_at' AS DATE) AS created_at,
           try_cast(doc ->> 'project_number' AS BIGINT) AS project_number,
           ((doc ->> 'source_api_enabled') = 'true') IS TRUE AS source_api_enabled,
           ((doc ->> 'target_api_enabled') = 'true') IS TRUE AS target_api_enabled
    FROM tasks WHERE task_type = 'projects' AND verdict = 'valid'
    QUALIFY row_number() OVER (
        PARTITION BY project_id, created_at ORDER BY enqueued_at DESC, task_id DESC) = 1
) t
JOIN placements USING (project_id)
