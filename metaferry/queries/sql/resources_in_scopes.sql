-- uses: scoped_rows
SELECT DISTINCT scope, kind, resource_name, target_resource_name, managing_system
FROM scoped_rows
WHERE scope IN ('organizations/410000000001', 'folders/520000000001', 'projects/730000000001')
