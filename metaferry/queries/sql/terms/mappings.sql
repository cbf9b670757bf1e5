SELECT 'ENTRY_GROUP' AS kind, * FROM entry_group_mappings
UNION ALL
SELECT 'TAG_TEMPLATE', * FROM tag_template_mappings
