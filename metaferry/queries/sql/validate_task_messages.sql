-- uses: tasks
SELECT task_id, task_type, deliveries, verdict FROM tasks
