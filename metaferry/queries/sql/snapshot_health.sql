WITH keys AS (
    SELECT 'project_snapshots' AS table_name, created_at, count(*) AS n
    FROM project_snapshots GROUP BY created_at, project_id
    UNION ALL
    SELECT 'entry_group_snapshots', created_at, count(*)
    FROM entry_group_snapshots GROUP BY created_at, resource_name
    UNION ALL
    SELECT 'tag_template_snapshots', created_at, count(*)
    FROM tag_template_snapshots GROUP BY created_at, resource_name
)
SELECT table_name, created_at, sum(n)::BIGINT AS row_count, count(*) AS key_count,
       count(*) FILTER (n > 1) AS repeated_keys,
       (created_at - lag(created_at) OVER dates)::INTEGER AS gap_days,
       created_at <= DATE '2025-03-31'
           AND (lead(created_at) OVER dates <= DATE '2025-03-31') IS NOT TRUE AS is_latest,
       created_at > DATE '1990-01-01' AND lead(created_at) OVER dates IS NULL AS is_newest
FROM keys GROUP BY table_name, created_at
WINDOW dates AS (PARTITION BY table_name ORDER BY created_at)
