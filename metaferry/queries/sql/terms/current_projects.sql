-- uses: project_rows
SELECT * FROM project_rows WHERE created_at = (SELECT max(created_at) FROM project_rows)
