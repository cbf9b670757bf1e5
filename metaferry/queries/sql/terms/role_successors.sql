-- uses: policy_pairs
SELECT kind, source_role, target_role, count(*) AS support,
       count(*) / sum(count(*)) OVER (PARTITION BY kind, source_role) AS agreement
FROM (
    SELECT DISTINCT kind, source_resource_name, target_resource_name, s.member,
           s.role AS source_role, t.role AS target_role
    FROM (
        SELECT *, unnest(target_grants) AS t
        FROM (SELECT *, unnest(source_grants) AS s FROM policy_pairs)
    )
    WHERE s.member = t.member
)
GROUP BY kind, source_role, target_role
QUALIFY row_number() OVER (PARTITION BY kind, source_role ORDER BY count(*) DESC, target_role) = 1
