-- uses: all_policies
SELECT policy_system, g.member, split_part(g.member, ':', 1) AS member_type,
       count(DISTINCT resource_name) AS resource_count, count(DISTINCT g.role) AS role_count,
       count(*) AS grant_count,
       count(DISTINCT resource_name) FILTER (g.role LIKE '%Owner') AS owned_count
FROM (
    SELECT DISTINCT policy_system, resource_name, unnest(grants) AS g
    FROM all_policies WHERE NOT is_live
)
GROUP BY ALL
