-- uses: requested_resources
SELECT kind, resource_name, (is_transferred IS FALSE)::BIGINT AS processed,
       if(is_transferred IS NULL, 0, n - processed) AS already_transferred,
       if(is_transferred IS NULL AND kind = 'ENTRY_GROUP', n, 0) AS not_found,
       if(is_transferred IS NULL AND kind = 'TAG_TEMPLATE', n, 0) AS failed
FROM requested_resources WHERE task_type = 'transfer'
