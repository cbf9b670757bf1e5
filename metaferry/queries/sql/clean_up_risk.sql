-- uses: scoped_rows calls
SELECT kind, root AS resource_name, principal, target_resource_name, count(*) AS call_count,
       count(*) FILTER (is_write) AS write_count, max(event_time) AS last_call
FROM calls JOIN (
    SELECT kind, resource_name AS root, min(target_resource_name) AS target_resource_name
    FROM scoped_rows WHERE scope = 'organizations/410000000001' AND managing_system = 'TARGET'
    GROUP BY ALL
) USING (root)
WHERE principal IS NOT NULL AND log_date BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
GROUP BY ALL
