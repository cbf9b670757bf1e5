-- uses: resource_rows
SELECT kind, resource_name, created_at, min(project_id) AS project_id,
       bool_or(managing_system = 'TARGET') AS is_transferred,
       bool_or(managing_system = 'SOURCE') AS says_source,
       CASE WHEN kind = 'TAG_TEMPLATE' THEN bool_or(is_publicly_readable IS TRUE) END AS is_public,
       bool_or(is_publicly_readable IS FALSE) AS says_private,
       bool_or(parsed IS NOT NULL) AS parses
FROM resource_rows
WHERE created_at <= DATE '2025-03-31'
GROUP BY kind, resource_name, created_at
