-- uses: log_rows
SELECT service_name, method_name,
       CASE WHEN service_name IS DISTINCT FROM 'oldcatalog.api.example' THEN 'other_service'
            WHEN method_name IS NULL THEN 'no_method'
            WHEN contains(method_name, 'oldcatalog.v2') THEN 'v2'
            WHEN has_tracked_method THEN 'tracked'
            WHEN regexp_full_match(method_name, 'oldcatalog\.v1\.Catalog\.('
                || 'StarEntry|UnstarEntry|TestIamPermission|ListRelationships'
                || '|TestUpdateTagPermission|ExportMetadata|ImportEntries'
                || '|SetConfig|RetrieveConfig|RetrieveEffectiveConfig)') THEN 'excluded'
            ELSE 'unlisted' END AS verdict,
       count(*) AS row_count, count(DISTINCT (insert_id, event_time)) AS entry_count
FROM log_rows GROUP BY ALL
