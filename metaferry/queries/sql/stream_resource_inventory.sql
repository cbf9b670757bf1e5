-- uses: daily_resources
SELECT kind, resource_name, min(created_at) AS first_seen, max(created_at) AS last_seen,
       min(created_at) FILTER (r.is_transferred) AS first_transferred,
       arg_max(r.is_transferred, created_at) AS is_transferred,
       arg_max(r.is_public, created_at) AS is_public
FROM daily_resources r GROUP BY kind, resource_name
