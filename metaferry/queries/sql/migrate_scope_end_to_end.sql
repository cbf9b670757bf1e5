-- uses: resolved_hits scopes mappings
-- A resource may be live under several spellings; only its exact name can be changed.
WITH resources AS (
    SELECT kind, resource_name,
           bool_or(managing_system = 'TARGET') FILTER (live_name = resource_name) AS was_moved,
           bool_or(NOT is_publicly_readable) FILTER (live_name = resource_name) IS TRUE
               AS published,
           bool_or(copy_name IS NOT NULL)
               AND (published OR bool_or(is_publicly_readable IS NOT FALSE)) AS gets_mapped
    FROM resolved_hits JOIN scopes USING (project_id)
    WHERE scope = 'folders/520000000001'
    GROUP BY kind, resource_name
)
SELECT kind, resource_name, published,
       is_mapped AND was_moved IS FALSE AS transferred,
       is_mapped AND was_moved IS NOT NULL AS removed
FROM (
    SELECT *, gets_mapped OR EXISTS (
               SELECT 1 FROM mappings m
               WHERE m.kind = r.kind AND m.source_resource_name = r.resource_name
           ) AS is_mapped
    FROM resources r
)
