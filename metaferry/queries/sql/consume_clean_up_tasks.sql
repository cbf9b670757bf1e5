-- uses: requested_resources
SELECT kind, resource_name, (is_transferred IS TRUE)::BIGINT AS processed,
       if(is_transferred IS FALSE, n, 0) AS not_transferred,
       n - processed - not_transferred AS not_found
FROM requested_resources WHERE task_type = 'clean_up'
