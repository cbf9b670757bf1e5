-- uses: live_resources live_policies
SELECT * FROM live_resources JOIN live_policies USING (resource_name) WHERE policy_system = 'SOURCE'
