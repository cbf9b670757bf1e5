-- The policies of both catalogs (once per name) and of the policy table, with their grants.
SELECT *, coalesce(list_sort(list_distinct([g.member FOR g IN grants])), []) AS members,
       coalesce(array_to_string(
           list_sort(list_distinct([g.role || '=' || g.member FOR g IN grants])), ';'), ''
       ) AS policy_text
FROM (
    SELECT * EXCLUDE (bindings), flatten([
               [{role: b.role, member: m} FOR m IN b.members IF m IS NOT NULL]
               FOR b IN bindings IF b.role IS NOT NULL
           ]) AS grants
    FROM (
        SELECT DISTINCT true AS is_live, resource_name, 'SOURCE' AS policy_system, bindings
        FROM source_catalog
        UNION ALL
        SELECT true, resource_name, 'TARGET', bindings FROM target_catalog
        UNION ALL
        SELECT false, resource_name, policy_system, bindings FROM iam_policies
    )
)
