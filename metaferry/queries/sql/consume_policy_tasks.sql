-- uses: resource_tasks live_policies
SELECT resource_name, policy_system, coalesce(policy_text, '') AS grants,
       max(created_at) AS last_requested
FROM (
    SELECT resource ->> 'system' AS policy_system,
           if(policy_system = 'SOURCE', resource_name, wanted) AS resource_name,
           try_cast(doc ->> 'created_at' AS DATE) AS created_at
    FROM resource_tasks WHERE task_type = 'policies'
)
LEFT JOIN live_policies USING (resource_name, policy_system)
GROUP BY ALL
