-- uses: latest_rows scopes
SELECT DISTINCT resource_name, parsed.p AS project_id, parsed.l AS location, parsed.i AS resource_id
FROM latest_rows JOIN scopes USING (project_id)
WHERE scope = 'folders/520000000001' AND NOT is_publicly_readable AND parsed IS NOT NULL
