-- Each distinct task with its parsed body and its verdict.
WITH delivered AS (
    SELECT task_id, task_type, make_timestamp(epoch_us(enqueued_at)) AS enqueued_at,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc, count(*) AS deliveries
    FROM task_messages GROUP BY task_id, task_type, enqueued_at, body
), groups AS (
    SELECT ['names', 'transfer', 'clean_up', 'policies'] AS nested
), rules AS (
    SELECT unnest(task_types) AS task_type, path, json_types, form, required
    FROM groups, LATERAL (VALUES
        (['projects', 'publish'], '$.project_id', ['VARCHAR'], NULL, true),
        (['projects'], '$.project_number', ['VARCHAR', 'UBIGINT', 'BIGINT'], '[0-9]{1,18}', true),
        (['projects'], '$.source_api_enabled', ['BOOLEAN'], NULL, false),
        (['projects'], '$.target_api_enabled', ['BOOLEAN'], NULL, false),
        (['projects', 'resources', 'policies'], '$.created_at', ['VARCHAR'],
            '[0-9]{4}-[0-9]{2}-[0-9]{2}', true),
        (['resources'], '$.scope', ['VARCHAR'], NULL, true),
        (['resources'], '$.resource_type', ['VARCHAR'], 'entry_group|tag_template', true),
        (['resources'], '$.next_page_token', ['VARCHAR'], NULL, false),
        (['resources'], '$.is_transferred', ['BOOLEAN'], NULL, false),
        (['resources'], '$.is_public', ['BOOLEAN'], NULL, NULL),
        (['publish'], '$.location', ['VARCHAR'], NULL, true),
        (['publish'], '$.resource_name', ['VARCHAR'], NULL, true),
        (nested, '$.resource_type', ['VARCHAR'], 'EntryGroup|TagTemplate', true),
        (nested, '$.resource', ['OBJECT'], NULL, true),
        (nested, '$.resource.project_id', ['VARCHAR'], NULL, true),
        (nested, '$.resource.location', ['VARCHAR'], NULL, true),
        (nested, '$.resource.resource_name', ['VARCHAR'], NULL, true),
        (['policies'], '$.resource.system', ['VARCHAR'], 'SOURCE|TARGET', true)
    ) listed(task_types, path, json_types, form, required)
), fields AS (
    SELECT *, coalesce(json_type(doc, path), 'NULL') AS found,
           json_extract_string(doc, path) AS content
    FROM delivered JOIN rules USING (task_type)
), findings AS (
    SELECT task_id,
           bool_or(found = 'NULL'
               AND coalesce(required, (doc ->> 'resource_type') = 'tag_template')
               AND (path NOT LIKE '$.resource.%' OR json_type(doc, '$.resource') = 'OBJECT')
           ) AS lacks_field,
           bool_or(found <> 'NULL' AND (
               NOT list_contains(json_types, found) OR NOT regexp_full_match(content, form)
               OR path = '$.created_at' AND coalesce(year(try_cast(content AS DATE)), 0) < 1
           )) AS has_bad_value
    FROM fields GROUP BY task_id
)
SELECT d.*, CASE WHEN f.task_id IS NULL THEN 'unknown_type'
                 WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                 WHEN lacks_field THEN 'missing_field'
                 WHEN has_bad_value THEN 'bad_value'
                 ELSE 'valid' END AS verdict
FROM delivered d LEFT JOIN findings f ON f.task_id = d.task_id
