SELECT project_id, min(digits::BIGINT) AS project_number,
       bool_or(display_name = 'oldcatalog.api.example') AS source_api_enabled,
       bool_or(display_name = 'newcatalog.api.example') AS target_api_enabled
FROM (
    SELECT display_name,
           regexp_extract(parent_full_resource_name, 'projects/([^/]+)$', 1) AS project_id,
           regexp_extract(project_path, 'projects/([0-9]{1,18})$', 1) AS digits
    FROM service_records
)
WHERE display_name IN ('oldcatalog.api.example', 'newcatalog.api.example')
  AND project_id <> '' AND digits <> ''
GROUP BY project_id
