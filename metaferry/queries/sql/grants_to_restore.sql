-- uses: mappings copies policy_pairs role_successors
WITH ambiguous AS (
    SELECT DISTINCT kind, target_resource_name, true AS is_ambiguous
    FROM (SELECT DISTINCT * FROM mappings)
    QUALIFY count(*) OVER (PARTITION BY kind, source_resource_name) > 1
         OR count(*) OVER (PARTITION BY kind, target_resource_name) > 1
)
SELECT DISTINCT p.kind, target_resource_name, g.member, g.role AS source_role, target_role,
       CASE WHEN is_ambiguous THEN 'ambiguous_mapping'
            WHEN g.member IN ('allUsers', 'allAuthenticatedUsers') THEN 'public_access'
            WHEN target_role IS NULL THEN 'unknown_role' END AS hold_reason
FROM (SELECT *, unnest(source_grants) AS g FROM policy_pairs) p
LEFT JOIN ambiguous USING (kind, target_resource_name)
LEFT JOIN role_successors r ON r.kind = p.kind AND r.source_role = g.role
WHERE NOT list_contains(target_members, g.member) AND g.member NOT LIKE 'deleted:%'
  AND target_resource_name IN (FROM copies)
