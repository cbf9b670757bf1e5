-- uses: policy_pairs
SELECT kind, source_resource_name, target_resource_name, g.member, change_type,
       string_agg(DISTINCT g.role, ',' ORDER BY g.role) AS role_names
FROM (
    SELECT *, 'lost' AS change_type, unnest(source_grants) AS g, target_members AS other_side
    FROM policy_pairs
    UNION ALL
    SELECT *, 'gained', unnest(target_grants), source_members FROM policy_pairs
)
WHERE NOT list_contains(other_side, g.member)
GROUP BY ALL
