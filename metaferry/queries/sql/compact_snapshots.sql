-- uses: resource_rows
SELECT kind, resource_name, created_at, project_id, location, resource_id, managing_system,
       is_publicly_readable,
       count(*) OVER (PARTITION BY kind, resource_name, created_at) AS rows_merged
FROM resource_rows
QUALIFY row_number() OVER (
    PARTITION BY kind, resource_name, created_at
    ORDER BY managing_system <> 'TARGET', managing_system <> 'SOURCE',
             is_publicly_readable DESC NULLS LAST,
             managing_system, project_id, location, resource_id) = 1
