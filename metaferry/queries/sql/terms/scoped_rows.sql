-- uses: latest_rows mappings scopes
SELECT DISTINCT s.scope, r.kind, r.resource_type, r.collections, r.resource_name, r.parsed,
       r.rebuilt_name, r.managing_system, r.is_publicly_readable, r.created_at,
       m.target_resource_name
FROM latest_rows r
JOIN scopes s USING (project_id)
JOIN mappings m ON m.kind = r.kind AND m.source_resource_name = r.resource_name
WHERE r.managing_system IN ('SOURCE', 'TARGET')
