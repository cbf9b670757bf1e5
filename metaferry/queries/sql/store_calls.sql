-- uses: calls
SELECT insert_id, event_time, project_id, principal, method_name, resource_type, root, user_agent,
       status_code, starts_with(principal, 'serviceAccount:') IS TRUE AS is_machine, is_write,
       is_failure, log_date
FROM calls
