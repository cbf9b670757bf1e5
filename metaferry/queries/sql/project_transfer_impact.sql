-- uses: current_resources calls policy_pairs
WITH pending AS (
    SELECT *, resource_name IN (SELECT root FROM calls WHERE root IS NOT NULL) AS is_active,
           EXISTS (
               SELECT 1 FROM policy_pairs p
               WHERE p.kind = r.kind AND p.source_resource_name = r.resource_name
                 AND NOT list_has_all(target_members, source_members)
           ) AS is_losing
    FROM current_resources r WHERE NOT is_transferred
), traffic AS (
    SELECT p.project_id, count(*) AS call_total, count(DISTINCT principal) AS principals
    FROM (SELECT DISTINCT project_id, resource_name FROM pending) p
    JOIN calls ON root = p.resource_name
    GROUP BY ALL
)
SELECT project_id, count(*) AS pending_count, count(*) FILTER (NOT is_mapped) AS unmapped_count,
       count(*) FILTER (is_active) AS active_count, coalesce(max(call_total), 0) AS call_count,
       coalesce(max(principals), 0) AS principal_count, count(*) FILTER (is_losing) AS losing_count
FROM pending LEFT JOIN traffic USING (project_id)
GROUP BY project_id
