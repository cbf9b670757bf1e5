-- uses: requested_resources
SELECT resource_name, (is_public IS FALSE)::BIGINT AS processed,
       if(is_public IS NULL, 0, n - processed) AS already_public,
       if(is_public IS NULL, n, 0) AS not_found
FROM requested_resources WHERE task_type = 'publish'
