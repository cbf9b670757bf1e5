WITH seen AS (
    SELECT resource_name FROM source_catalog
    UNION SELECT resource_name FROM target_catalog
    UNION SELECT payload.resource_name FROM audit_log
), split AS (
    SELECT resource_name, regexp_matches(resource_name,
               '^projects/[^/]+/locations/[^/]+/(entryGroups|tagTemplates|aspectTypes)/[^/]'
           ) AS is_valid,
           if(is_valid, string_split(resource_name, '/'), NULL) AS part
    FROM seen WHERE resource_name IS NOT NULL
)
SELECT resource_name, is_valid,
       CASE WHEN part[5] = 'entryGroups' THEN 'ENTRY_GROUP' WHEN is_valid THEN 'TAG_TEMPLATE' END
           AS kind,
       part[2] AS project_id, part[4] AS location, part[6] AS resource_id,
       'projects/' || project_id || '/locations/' || location
           || if(kind = 'ENTRY_GROUP', '/entryGroups/', '/tagTemplates/') || resource_id
           AS source_name,
       if(kind = 'ENTRY_GROUP', source_name,
          'projects/' || project_id || '/locations/global/aspectTypes/' || resource_id
       ) AS target_name
FROM split
