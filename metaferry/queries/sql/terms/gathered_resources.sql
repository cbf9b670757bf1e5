-- uses: merged_projects placements resolved_hits
SELECT *, list_contains(elements, 'ORGANIZATION:410000000001') AS in_scope
FROM resolved_hits JOIN merged_projects USING (project_id) JOIN placements USING (project_id)
