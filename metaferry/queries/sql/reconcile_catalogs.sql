-- uses: mappings live_resources copies
SELECT DISTINCT m.*,
       CASE WHEN transfer_status IS NULL THEN 'target_missing'
            WHEN s.kind IS NULL AND transfer_status = 'TRANSFERRED' THEN 'cleaned_up'
            WHEN s.kind IS NULL THEN 'source_missing'
            WHEN is_transferred <> (transfer_status = 'TRANSFERRED') THEN 'state_mismatch'
            ELSE 'consistent' END AS verdict
FROM mappings m
LEFT JOIN live_resources s ON s.kind = m.kind AND s.resource_name = source_resource_name
LEFT JOIN target_catalog t ON t.resource_name = target_resource_name
UNION ALL
SELECT s.kind, resource_name, NULL, 'unmapped'
FROM live_resources s
ANTI JOIN mappings m ON m.kind = s.kind AND source_resource_name = resource_name
UNION ALL
SELECT NULL, NULL, copy_name, 'unclaimed_target'
FROM copies ANTI JOIN mappings ON target_resource_name = copy_name
