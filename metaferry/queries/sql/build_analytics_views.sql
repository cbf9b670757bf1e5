-- uses: tracked_rows resource_rows mappings
WITH interactions AS (
    SELECT principal, unnest(permission_types) FROM tracked_rows
), newest AS (
    SELECT * FROM resource_rows WHERE created_at > DATE '1990-01-01'
    QUALIFY created_at = max(created_at) OVER (PARTITION BY kind)
)
SELECT 'resource_interactions' AS view_name, count(*) AS row_count FROM interactions
UNION ALL
SELECT 'access_summary', count(*) FROM (SELECT DISTINCT principal FROM interactions)
UNION ALL
SELECT 'policy_comparison', count(*)
FROM newest r
LEFT JOIN mappings m ON m.kind = r.kind AND m.source_resource_name = r.resource_name
LEFT JOIN iam_policies s ON s.policy_system = 'SOURCE' AND s.resource_name = r.resource_name
LEFT JOIN iam_policies t ON t.policy_system = 'TARGET' AND t.resource_name = m.target_resource_name
