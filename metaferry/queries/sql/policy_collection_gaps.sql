-- uses: mappings live_policies all_policies
SELECT policy_system, resource_name, count(s.policy_text) AS stored_rows,
       count(DISTINCT s.policy_text) AS stored_versions,
       CASE WHEN stored_rows = 0 THEN 'never_collected'
            WHEN NOT bool_or(s.policy_text = l.policy_text) THEN 'outdated'
            WHEN stored_versions > 1 THEN 'ambiguous' ELSE 'current' END AS verdict
FROM (
    SELECT 'SOURCE' AS policy_system, source_resource_name AS resource_name FROM mappings
    UNION SELECT 'TARGET', target_resource_name FROM mappings
)
JOIN live_policies l USING (policy_system, resource_name)
LEFT JOIN (SELECT * FROM all_policies WHERE NOT is_live) s USING (policy_system, resource_name)
GROUP BY policy_system, resource_name
