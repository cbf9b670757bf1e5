-- uses: latest_rows scopes live_resources
SELECT resource_name,
       CASE WHEN is_public THEN 'already_public' WHEN NOT is_public THEN 'processed'
            ELSE 'not_found' END AS outcome,
       if(is_public IS NULL, 400, 200) AS status,
       if(is_public IS NULL, NULL, true) AS is_public_after
FROM (
    SELECT DISTINCT kind, rebuilt_name AS resource_name
    FROM latest_rows JOIN scopes USING (project_id)
    WHERE scope = 'organizations/410000000001' AND NOT is_publicly_readable AND parsed IS NOT NULL
)
LEFT JOIN live_resources USING (kind, resource_name)
