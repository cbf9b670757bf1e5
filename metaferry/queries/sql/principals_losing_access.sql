-- uses: policy_pairs calls
SELECT source_resource_name, target_resource_name, principal, count(*) AS call_count,
       count(*) FILTER (is_write) AS write_count, max(event_time) AS last_call
FROM policy_pairs JOIN calls ON root = source_resource_name
WHERE NOT is_transferred AND NOT is_failure
  AND list_contains(source_members, principal)
  AND NOT list_has_any(target_members, [principal, 'allUsers', 'allAuthenticatedUsers'])
GROUP BY ALL
