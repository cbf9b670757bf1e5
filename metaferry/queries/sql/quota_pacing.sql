-- uses: latest_rows mappings
SELECT *, (row_number() OVER (PARTITION BY location ORDER BY resource_name, kind) - 1) // 3
           AS dispatch_second
FROM (
    SELECT DISTINCT r.kind, resource_name, location
    FROM latest_rows r
    ANTI JOIN mappings m ON m.kind = r.kind AND m.source_resource_name = r.resource_name
    WHERE r.kind = 'ENTRY_GROUP' OR is_publicly_readable
)
