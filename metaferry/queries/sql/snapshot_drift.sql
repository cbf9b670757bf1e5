-- uses: current_resources live_resources
SELECT * FROM (
    SELECT kind, resource_name, unnest([
               CASE WHEN c.kind IS NULL THEN 'only_live' WHEN l.kind IS NULL THEN 'only_snapshot'
                    WHEN c.is_transferred <> l.is_transferred THEN 'transfer_differs' END,
               CASE WHEN c.is_public <> l.is_public THEN 'visibility_differs' END
           ]) AS drift
    FROM current_resources c FULL JOIN live_resources l USING (kind, resource_name)
)
WHERE drift IS NOT NULL
