-- uses: latest_rows mappings
SELECT resource_type, project_id, location, resource_id
FROM latest_rows r
ANTI JOIN mappings m ON m.kind = r.kind AND m.source_resource_name = r.resource_name
WHERE r.kind = 'ENTRY_GROUP' OR is_publicly_readable
