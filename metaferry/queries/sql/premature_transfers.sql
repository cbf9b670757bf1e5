-- uses: resource_tasks replayed_tasks
SELECT task_id, resource_name, enqueued_at, published_at,
       published_at + INTERVAL 24 HOURS AS safe_from
FROM resource_tasks JOIN (
    SELECT kind, resource_name, enqueued_at AS published_at FROM resource_tasks
    WHERE task_type = 'publish'
      AND task_id IN (SELECT task_id FROM replayed_tasks WHERE outcome = 'processed')
) USING (kind, resource_name)
WHERE task_type = 'transfer' AND enqueued_at < safe_from
