-- uses: current_projects project_ancestors
SELECT project_id, lower(ancestor_type) || 's/' || ancestor_id AS scope
FROM project_ancestors WHERE ancestor_type IN ('ORGANIZATION', 'FOLDER')
UNION
SELECT project_id, 'projects/' || project_number FROM current_projects WHERE len(ancestry) > 0
