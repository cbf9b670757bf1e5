-- uses: scoped_rows
SELECT resource_type, parsed.p AS project_id, parsed.l AS location, parsed.i AS resource_id,
       target_resource_name
FROM scoped_rows
WHERE scope = 'folders/520000000001' AND managing_system = 'TARGET' AND parsed IS NOT NULL
