-- uses: policy_fetches
SELECT coalesce('iam-discovery-' || routing_location, 'iam-discovery') AS queue_name,
       count(*) AS item_count, if(routing_location IS NULL, 2, 4) AS rate_per_second,
       ceil(item_count / rate_per_second)::BIGINT AS drain_seconds
FROM (
    SELECT DISTINCT kind, resource_name, target_resource_name, managing_system, routing_location
    FROM policy_fetches WHERE scope = 'organizations/410000000001'
)
GROUP BY routing_location
