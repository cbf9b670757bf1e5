-- uses: latest_rows mappings copies
WITH unmapped AS (
    SELECT r.*, if(r.kind = 'ENTRY_GROUP', name_from_columns,
                   'projects/' || project_id || '/locations/global/aspectTypes/' || resource_id
           ) AS wanted
    FROM latest_rows r
    ANTI JOIN mappings m ON m.kind = r.kind AND m.source_resource_name = r.resource_name
    WHERE r.kind = 'ENTRY_GROUP' OR is_publicly_readable
), pairs AS (
    SELECT *, false AS is_new FROM mappings
    UNION ALL
    SELECT kind, name_from_columns, coalesce(direct.copy_name, suffixed.copy_name), true
    FROM unmapped
    LEFT JOIN copies direct ON direct.copy_name = wanted
    LEFT JOIN copies suffixed ON suffixed.copy_name = wanted || '_' || location
)
SELECT kind, source_resource_name, target_resource_name, bool_and(is_new) AS is_new
FROM pairs WHERE target_resource_name IS NOT NULL GROUP BY ALL
