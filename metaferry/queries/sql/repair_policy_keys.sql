-- uses: all_policies
SELECT if(is_misfiled, 'projects/' || part[2] || '/locations/global/aspectTypes/' || part[6],
          old_name) AS resource_name,
       policy_system, policy_text AS grants, count(*) AS rows_merged,
       count(*) FILTER (is_misfiled) AS rows_repaired
FROM (
    SELECT resource_name AS old_name, policy_system, policy_text,
           string_split(resource_name, '/') AS part,
           policy_system = 'TARGET' AND regexp_full_match(
               resource_name, 'projects/[^/]+/locations/[^/]+/tagTemplates/[^/]+') AS is_misfiled
    FROM all_policies
    WHERE NOT is_live
)
GROUP BY ALL
