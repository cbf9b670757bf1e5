SELECT resource_name, target_resource_name, project_id, location, tag_template_id,
       managing_system, is_publicly_readable, created_at
FROM tag_template_snapshots LEFT JOIN tag_template_mappings ON source_resource_name = resource_name
