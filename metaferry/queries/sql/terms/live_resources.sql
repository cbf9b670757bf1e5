SELECT DISTINCT if(search_result_type = 2, 'TAG_TEMPLATE', 'ENTRY_GROUP') AS kind, resource_name,
       transferred IS TRUE AS is_transferred, is_publicly_readable IS TRUE AS is_public
FROM source_catalog
WHERE search_result_type IN (2, 3)
