-- uses: current_projects
SELECT DISTINCT project_id, a.type AS ancestor_type, a.id AS ancestor_id
FROM (SELECT project_id, unnest(ancestors) AS a FROM current_projects)
