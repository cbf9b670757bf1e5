-- uses: tasks
SELECT enqueued_at::DATE AS enqueue_date, task_type, sum(t.deliveries)::BIGINT AS deliveries,
       count(*) AS task_count, count(*) FILTER (t.deliveries > 1) AS redelivered_tasks,
       max(t.deliveries) AS max_deliveries, count(*) FILTER (verdict <> 'valid') AS invalid_tasks,
       invalid_tasks / task_count AS error_share
FROM tasks t GROUP BY enqueue_date, task_type
