-- uses: resource_policies live_policies
SELECT DISTINCT policy_system, resource_name, g.role AS role_name, g.member,
       CASE WHEN g.member IN ('allUsers', 'allAuthenticatedUsers') THEN 'public'
            WHEN g.member LIKE 'deleted:%' THEN 'deleted'
            WHEN g.member LIKE 'domain:%' THEN 'domain'
            WHEN regexp_matches(g.member, '^(user|group):')
             AND translate(g.member, 'CORPEXAML', 'corpexaml') NOT LIKE '%@corp.example'
                THEN 'external' END AS exposure
FROM (
    SELECT policy_system, resource_name, unnest(grants) AS g FROM resource_policies
    UNION ALL
    SELECT policy_system, resource_name, unnest(grants) FROM live_policies
    WHERE policy_system = 'TARGET'
)
WHERE exposure IS NOT NULL
