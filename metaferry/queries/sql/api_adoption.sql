-- uses: log_rows
SELECT principal, count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count,
       max(event_time) FILTER (is_old) AS last_old,
       min(event_time) FILTER (NOT is_old) AS first_new,
       CASE WHEN first_new IS NULL THEN 'old_only' WHEN last_old IS NULL THEN 'new_only'
            WHEN last_old < TIMESTAMP '2025-03-24' THEN 'switched' ELSE 'mixed' END AS stage
FROM (
    SELECT DISTINCT insert_id, event_time, principal, service_name LIKE 'old%' AS is_old
    FROM log_rows
    WHERE service_name IN ('oldcatalog.api.example', 'newcatalog.api.example')
      AND principal IS NOT NULL
)
GROUP BY principal
