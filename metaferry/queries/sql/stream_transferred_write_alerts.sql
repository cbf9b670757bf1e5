-- uses: calls daily_resources
SELECT insert_id, event_time, root AS resource_name, transferred_on, principal, method_name,
       status_code
FROM calls JOIN (
    SELECT resource_name AS root, min(created_at) AS transferred_on
    FROM daily_resources WHERE is_transferred GROUP BY ALL
) USING (root)
WHERE is_write AND log_date > transferred_on
