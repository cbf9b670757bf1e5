-- uses: resource_tasks live_resources
-- Each row of "states" is a task with the state that it finds.
WITH RECURSIVE queue AS (
    SELECT task_id, task_type, kind, resource_name,
           row_number() OVER (PARTITION BY kind, resource_name ORDER BY enqueued_at, task_id) AS n
    FROM resource_tasks WHERE task_type IN ('publish', 'transfer', 'clean_up')
), states AS (
    SELECT q.*, is_public IS NOT NULL AS is_present, is_public, is_transferred
    FROM queue q LEFT JOIN live_resources USING (kind, resource_name) WHERE n = 1
    UNION ALL
    SELECT q.*, is_present AND NOT (s.task_type = 'clean_up' AND is_transferred),
           is_public OR s.task_type = 'publish', is_transferred OR s.task_type = 'transfer'
    FROM states s JOIN queue q
      ON q.kind = s.kind AND q.resource_name = s.resource_name AND q.n = s.n + 1
)
SELECT task_id, task_type, resource_name,
       CASE WHEN NOT is_present AND task_type = 'transfer' AND kind = 'TAG_TEMPLATE' THEN 'error'
            WHEN NOT is_present THEN 'not_found'
            WHEN task_type = 'publish' THEN if(is_public, 'already_public', 'processed')
            WHEN task_type = 'transfer' THEN if(is_transferred, 'already_transferred', 'processed')
            ELSE if(is_transferred, 'processed', 'not_transferred') END AS outcome,
       CASE WHEN outcome = 'error' THEN 500 WHEN NOT is_present AND task_type = 'publish' THEN 400
            ELSE 200 END AS status
FROM states
