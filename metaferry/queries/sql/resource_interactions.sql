-- uses: log_rows
SELECT resource_name, resource_type, method_name, principal,
       unnest(permission_types) AS permission_type
FROM log_rows
