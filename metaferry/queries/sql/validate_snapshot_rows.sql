-- uses: resource_rows
SELECT kind, resource_name, managing_system, created_at, concat_ws(',',
           CASE WHEN parsed IS NULL THEN 'bad_name'
                WHEN resource_name <> name_from_columns THEN 'name_mismatch' END,
           CASE WHEN managing_system NOT IN ('SOURCE', 'TARGET') THEN 'bad_system' END,
           CASE WHEN created_at > DATE '2025-03-31' THEN 'future_date' END) AS reasons
FROM resource_rows WHERE reasons <> ''
