SELECT 'project_snapshots' AS table_name, count(*) AS row_count FROM project_snapshots
UNION ALL SELECT 'entry_group_snapshots', count(*) FROM entry_group_snapshots
UNION ALL SELECT 'tag_template_snapshots', count(*) FROM tag_template_snapshots
UNION ALL SELECT 'entry_group_mappings', count(*) FROM (SELECT DISTINCT * FROM entry_group_mappings)
UNION ALL
SELECT 'tag_template_mappings', count(*) FROM (SELECT DISTINCT * FROM tag_template_mappings)
UNION ALL SELECT 'iam_policies', count(*) FROM iam_policies
