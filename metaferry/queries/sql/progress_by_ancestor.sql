-- uses: project_ancestors current_resources
SELECT ancestor_type, ancestor_id, count(DISTINCT project_id) AS project_count,
       count(kind) AS resource_count, count(*) FILTER (is_mapped) AS mapped_count,
       count(*) FILTER (is_transferred) AS transferred_count,
       count(DISTINCT project_id) FILTER (kind IS NOT NULL)
           - count(DISTINCT project_id) FILTER (NOT is_transferred) AS finished_projects,
       transferred_count / nullif(resource_count, 0) AS transferred_share
FROM project_ancestors LEFT JOIN current_resources USING (project_id)
GROUP BY ancestor_type, ancestor_id
