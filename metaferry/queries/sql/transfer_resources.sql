-- uses: scoped_rows live_resources
SELECT kind, resource_name,
       CASE WHEN is_transferred THEN 'already_transferred' WHEN NOT is_transferred THEN 'processed'
            WHEN kind = 'ENTRY_GROUP' THEN 'not_found' ELSE 'error' END AS outcome,
       if(outcome = 'error', 500, 200) AS status,
       if(is_transferred IS NULL, NULL, true) AS transferred_after
FROM (
    SELECT DISTINCT kind, rebuilt_name AS resource_name FROM scoped_rows
    WHERE scope = 'organizations/410000000001' AND managing_system = 'SOURCE' AND parsed IS NOT NULL
)
LEFT JOIN live_resources USING (kind, resource_name)
