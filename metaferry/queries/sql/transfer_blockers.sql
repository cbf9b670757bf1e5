-- uses: current_resources current_projects
SELECT kind, resource_name, project_id,
       CASE WHEN NOT parses THEN 'bad_name'
            WHEN NOT says_source THEN 'unknown_system'
            WHEN project_id NOT IN (SELECT project_id FROM current_projects) THEN 'unknown_project'
            WHEN project_id NOT IN (SELECT project_id FROM current_projects WHERE len(ancestry) > 0)
                THEN 'no_ancestry'
            WHEN is_mapped THEN 'none'
            WHEN kind = 'TAG_TEMPLATE' AND NOT is_public THEN 'private'
            ELSE 'unmapped' END AS blocker
FROM current_resources WHERE NOT is_transferred
