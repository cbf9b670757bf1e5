-- uses: current_resources
SELECT kind, resource_name,
       row_number() OVER (PARTITION BY kind ORDER BY resource_name) - 1 AS item_index,
       item_index // 10000 AS chunk_index
FROM current_resources WHERE says_source AND is_mapped
