SELECT resource_name, target_resource_name, project_id, location, entry_group_id,
       managing_system, created_at
FROM entry_group_snapshots LEFT JOIN entry_group_mappings ON source_resource_name = resource_name
