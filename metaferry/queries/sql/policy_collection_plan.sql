-- uses: policy_fetches
SELECT resource_type, project_id, location, resource_id, managing_system AS policy_system,
       routing_location, created_at
FROM policy_fetches WHERE scope = 'folders/520000000001'
