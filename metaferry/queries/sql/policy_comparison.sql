-- uses: resource_rows mappings all_policies
WITH newest AS (
    SELECT * FROM resource_rows WHERE created_at > DATE '1990-01-01'
    QUALIFY created_at = max(created_at) OVER (PARTITION BY kind)
), collected AS (
    SELECT * FROM all_policies WHERE NOT is_live
)
SELECT r.kind AS resource_type, r.resource_name, m.target_resource_name,
       coalesce(s.policy_text, '') AS source_grants, coalesce(t.policy_text, '') AS target_grants
FROM newest r
LEFT JOIN mappings m ON m.kind = r.kind AND m.source_resource_name = r.resource_name
LEFT JOIN collected s ON s.policy_system = 'SOURCE' AND s.resource_name = r.resource_name
LEFT JOIN collected t ON t.policy_system = 'TARGET' AND t.resource_name = m.target_resource_name
