-- uses: daily_resources mappings
SELECT r.*, EXISTS (
           SELECT 1 FROM mappings m
           WHERE m.kind = r.kind AND m.source_resource_name = r.resource_name
       ) AS is_mapped
FROM daily_resources r
QUALIFY created_at = max(created_at) OVER (PARTITION BY kind)
