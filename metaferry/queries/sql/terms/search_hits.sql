-- uses: live_resources
SELECT kind, array_to_string([part[1], part[2], part[3], part[4],
           if(kind = 'ENTRY_GROUP', 'entryGroups', 'tagTemplates'), part[6]], '/') AS resource_name,
       part[2] AS project_id, part[4] AS location, part[6] AS resource_id,
       if(is_transferred, 'TARGET', 'SOURCE') AS managing_system,
       if(kind = 'TAG_TEMPLATE', is_public, NULL) AS is_publicly_readable, live_name
FROM (
    SELECT kind, is_transferred, is_public, resource_name AS live_name,
           string_split(resource_name, '/') AS part
    FROM live_resources
)
WHERE part[1] = 'projects' AND part[2] <> '' AND part[3] = 'locations' AND part[4] <> ''
  AND if(kind = 'ENTRY_GROUP', part[5] = 'entryGroups', part[5] IN ('tagTemplates', 'aspectTypes'))
  AND part[6] <> ''
