-- uses: merged_projects placements
SELECT m.*, ancestry, DATE '2025-03-31' AS created_at
FROM merged_projects m JOIN placements USING (project_id)
