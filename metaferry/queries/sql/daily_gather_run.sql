-- uses: gathered_fetches live_policies
SELECT n.* EXCLUDE (fetched), if(fetched <> '', coalesce(policy_text, ''), NULL) AS grants
FROM gathered_fetches n
LEFT JOIN live_policies p ON p.resource_name = fetched AND p.policy_system = managing_system
