-- uses: tracked_rows
SELECT insert_id, event_time, log_date, project_id, method_name, resource_name,
       principal_subject, principal_email
FROM tracked_rows
