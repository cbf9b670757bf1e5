-- uses: scoped_rows live_resources
WITH prefixes AS (
    SELECT unnest([array_to_string(part[1:n], '/') FOR n IN range(1, len(part) + 1)]) AS prefix
    FROM (SELECT DISTINCT string_split(resource_name, '/') AS part FROM source_catalog)
)
SELECT kind, resource_name,
       CASE WHEN is_transferred THEN 'processed' WHEN NOT is_transferred THEN 'not_transferred'
            ELSE 'not_found' END AS outcome,
       200 AS status,
       if(is_transferred, (SELECT count(*) FROM prefixes WHERE prefix = r.resource_name), 0)
           AS names_removed
FROM (
    SELECT DISTINCT kind, rebuilt_name AS resource_name FROM scoped_rows
    WHERE scope = 'organizations/410000000001' AND managing_system = 'TARGET' AND parsed IS NOT NULL
) r
LEFT JOIN live_resources USING (kind, resource_name)
