-- uses: log_rows
SELECT principal, count(principal) AS total_calls,
       count(*) FILTER (permission = 'ADMIN_READ') AS admin_read_calls,
       count(*) FILTER (permission = 'DATA_READ') AS data_read_calls,
       count(*) FILTER (permission = 'DATA_WRITE') AS data_write_calls,
       count(*) FILTER (resource_type = 'TAG_TEMPLATE') AS tag_template_calls,
       count(*) FILTER (resource_type = 'ENTRY_GROUP') AS entry_group_calls,
       count(*) FILTER (resource_type = 'ENTRY') AS entry_calls
FROM (SELECT principal, resource_type, unnest(permission_types) AS permission FROM log_rows)
GROUP BY principal
