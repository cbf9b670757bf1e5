-- uses: mappings resource_policies live_policies
SELECT m.*, s.is_transferred, s.grants AS source_grants, s.members AS source_members,
       t.grants AS target_grants, t.members AS target_members
FROM (SELECT DISTINCT * FROM mappings) m
JOIN resource_policies s ON s.kind = m.kind AND s.resource_name = m.source_resource_name
JOIN live_policies t ON t.policy_system = 'TARGET' AND t.resource_name = m.target_resource_name
