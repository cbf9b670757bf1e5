-- uses: current_resources log_rows
SELECT project_id, resource_count, coalesce(logged_days, 0) AS logged_days, last_entry,
       CASE WHEN last_entry IS NULL THEN 'no_log'
            WHEN last_entry < TIMESTAMP '2025-03-24' THEN 'stopped'
            ELSE 'logged' END AS verdict
FROM (SELECT project_id, count(*) AS resource_count FROM current_resources GROUP BY ALL)
LEFT JOIN (
    SELECT project_id, count(DISTINCT log_date) AS logged_days, max(event_time) AS last_entry
    FROM log_rows
    WHERE service_name = 'oldcatalog.api.example' AND log_date <= DATE '2025-03-31'
    GROUP BY ALL
) USING (project_id)
