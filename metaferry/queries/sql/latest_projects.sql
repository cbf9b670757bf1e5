-- uses: current_projects
SELECT project_id, project_number, source_api_enabled, target_api_enabled,
       ancestry_text AS ancestry, organization_id, created_at
FROM current_projects
