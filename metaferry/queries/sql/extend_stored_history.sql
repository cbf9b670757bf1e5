-- uses: merged_projects placements mappings gathered_resources gathered_pairs gathered_fetches
WITH old_rows AS (
    SELECT 'ENTRY_GROUP' AS kind, resource_name, created_at FROM entry_group_snapshots
    UNION ALL
    SELECT 'TAG_TEMPLATE', resource_name, created_at FROM tag_template_snapshots
), snapshots AS (
    SELECT false AS is_after, * FROM old_rows
    UNION ALL
    SELECT true, * FROM old_rows WHERE created_at <> DATE '2025-03-31'
    UNION ALL
    SELECT true, kind, resource_name, DATE '2025-03-31' FROM (
        SELECT DISTINCT kind, resource_name, managing_system, is_publicly_readable
        FROM gathered_resources
    )
), pairs AS (
    SELECT true AS is_after, * FROM gathered_pairs UNION ALL SELECT false, * FROM mappings
), everything AS (
    SELECT lower(kind) || 's_view' AS object_name, created_at, is_after,
           target_resource_name IS NULL AS is_unmapped
    FROM snapshots LEFT JOIN pairs USING (is_after, kind, resource_name)
    UNION ALL SELECT lower(kind) || '_snapshots', created_at, is_after, NULL FROM snapshots
    UNION ALL SELECT lower(kind) || '_mappings', NULL, is_after, NULL FROM pairs
    UNION ALL SELECT 'project_snapshots', created_at, false, NULL FROM project_snapshots
    UNION ALL SELECT 'project_snapshots', created_at, true, NULL FROM project_snapshots
              WHERE created_at <> DATE '2025-03-31'
    UNION ALL SELECT 'project_snapshots', DATE '2025-03-31', true, NULL
              FROM merged_projects JOIN placements USING (project_id)
    UNION ALL SELECT 'iam_policies', NULL, unnest([false, true]), NULL FROM iam_policies
    UNION ALL SELECT 'iam_policies', NULL, true, NULL FROM (
        SELECT DISTINCT fetched, managing_system FROM gathered_fetches WHERE fetched <> ''
    )
)
SELECT object_name, created_at, count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (is_after) AS rows_after,
       if(object_name LIKE '%_view', count(*) FILTER (is_after AND is_unmapped), NULL)
           AS unmapped_after
FROM everything GROUP BY object_name, created_at
