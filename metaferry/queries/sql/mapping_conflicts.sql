-- uses: mappings
SELECT kind, source_resource_name, target_resource_name,
       count(*) OVER (PARTITION BY kind, source_resource_name) AS targets_of_source,
       count(*) OVER (PARTITION BY kind, target_resource_name) AS sources_of_target,
       resource_name IS NOT NULL AS target_exists, copies
FROM (SELECT *, count(*) AS copies FROM mappings GROUP BY ALL)
LEFT JOIN target_catalog ON resource_name = target_resource_name
QUALIFY targets_of_source > 1 OR sources_of_target > 1 OR NOT target_exists
