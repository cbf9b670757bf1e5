-- uses: resource_policies
SELECT kind, policy_text AS grants, count(*) AS resource_count,
       count(*) FILTER (NOT is_transferred) AS pending_count,
       len(list_distinct(flatten(list(members)))) AS member_count,
       min(resource_name) AS example_resource
FROM resource_policies GROUP BY kind, policy_text
