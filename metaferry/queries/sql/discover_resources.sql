-- uses: search_hits current_projects
SELECT DISTINCT * EXCLUDE (live_name), DATE '2025-03-31' AS created_at
FROM search_hits
WHERE project_id IN (SELECT project_id FROM current_projects)
