-- uses: merged_projects
SELECT *, DATE '2025-03-31' AS created_at FROM merged_projects
