-- Both kinds' snapshot rows, with the name's segments if it parses for the kind.
SELECT *, CASE WHEN part[1] = 'projects' AND part[2] <> '' AND part[3] = 'locations'
                AND part[4] <> '' AND list_contains(collections, part[5]) AND part[6] <> ''
               THEN {p: part[2], l: part[4], i: part[6]} END AS parsed,
       'projects/' || parsed['p'] || '/locations/' || parsed['l'] || '/' || collections[1] || '/'
           || parsed['i'] AS rebuilt_name,
       'projects/' || project_id || '/locations/' || location || '/' || collections[1] || '/'
           || resource_id AS name_from_columns
FROM (
    SELECT 'ENTRY_GROUP' AS kind, 'EntryGroup' AS resource_type, ['entryGroups'] AS collections,
           resource_name, project_id, location, entry_group_id AS resource_id, managing_system,
           NULL::BOOLEAN AS is_publicly_readable, created_at,
           string_split(resource_name, '/') AS part
    FROM entry_group_snapshots
    UNION ALL
    SELECT 'TAG_TEMPLATE', 'TagTemplate', ['tagTemplates', 'aspectTypes'],
           resource_name, project_id, location, tag_template_id, managing_system,
           is_publicly_readable, created_at, string_split(resource_name, '/')
    FROM tag_template_snapshots
)
