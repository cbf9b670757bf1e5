-- uses: requested_resources
WITH deleted AS (
    SELECT resource_name FROM requested_resources WHERE task_type = 'clean_up' AND is_transferred
), remaining AS (
    SELECT DISTINCT resource_name, search_result_type, regexp_extract(resource_name,
        '^projects/[^/]+/locations/[^/]+/(entryGroups|tagTemplates|aspectTypes)/[^/]+'
    ) AS parent_name
    FROM source_catalog ANTI JOIN deleted USING (resource_name)
)
SELECT *, parent_name IN (SELECT resource_name FROM deleted) AS removed
FROM remaining
WHERE parent_name <> '' AND parent_name NOT IN (SELECT resource_name FROM remaining)
