-- uses: project_rows
SELECT project_id, created_at, lag(created_at) OVER dates AS previous_date,
       lag(ancestry_text) OVER dates AS old_ancestry, ancestry_text AS new_ancestry,
       lag(organization_id) OVER dates IS DISTINCT FROM organization_id AS changed_organization
FROM (SELECT DISTINCT ON (project_id, created_at) * FROM project_rows ORDER BY ancestry_text)
WINDOW dates AS (PARTITION BY project_id ORDER BY created_at)
QUALIFY old_ancestry <> new_ancestry
