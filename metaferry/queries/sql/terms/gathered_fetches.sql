-- uses: gathered_resources gathered_pairs
SELECT DISTINCT kind, resource_name, managing_system, target_resource_name,
       CASE WHEN in_scope IS NOT TRUE OR target_resource_name IS NULL THEN NULL
            WHEN managing_system = 'SOURCE' THEN resource_name
            WHEN kind = 'ENTRY_GROUP' THEN regexp_extract(
                target_resource_name, '^projects/[^/]+/locations/[^/]+/entryGroups/[^/]+')
            ELSE regexp_replace(
                regexp_extract(target_resource_name,
                    '^projects/[^/]+/locations/[^/]+/(tagTemplates|aspectTypes)/[^/]+'),
                '^(projects/[^/]+/locations/)[^/]+/[^/]+', '\1global/aspectTypes')
       END AS fetched
FROM gathered_resources LEFT JOIN gathered_pairs USING (kind, resource_name)
