-- uses: gathered_resources mappings
SELECT kind, source_resource_name AS resource_name, target_resource_name FROM mappings
UNION ALL
SELECT DISTINCT f.kind, resource_name, copy_name
FROM gathered_resources f
ANTI JOIN mappings m ON m.kind = f.kind AND source_resource_name = resource_name
WHERE is_publicly_readable IS NOT FALSE AND copy_name IS NOT NULL
