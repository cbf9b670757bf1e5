-- uses: policy_fetches live_policies
SELECT resource_name, policy_system, coalesce(policy_text, '') AS grants
FROM (
    SELECT DISTINCT managing_system AS policy_system,
           'projects/' || project_id || '/locations/'
               || if(managing_system = 'TARGET' AND kind = 'TAG_TEMPLATE',
                     'global/aspectTypes', location || '/' || collections[1])
               || '/' || resource_id AS resource_name
    FROM policy_fetches WHERE scope = 'organizations/410000000001'
)
LEFT JOIN live_policies USING (resource_name, policy_system)
