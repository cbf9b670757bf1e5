-- uses: tasks
-- The valid tasks that name one resource.
SELECT *, if(resource_type = 'EntryGroup', 'ENTRY_GROUP', 'TAG_TEMPLATE') AS kind,
       'projects/' || project_id || '/locations/' || location
           || if(kind = 'ENTRY_GROUP', '/entryGroups/', '/tagTemplates/') || resource_id
           AS resource_name,
       if(kind = 'ENTRY_GROUP', resource_name,
          'projects/' || project_id || '/locations/global/aspectTypes/' || resource_id) AS wanted
FROM (
    SELECT task_id, task_type, enqueued_at, doc,
           if(task_type = 'publish', 'TagTemplate', doc ->> 'resource_type') AS resource_type,
           if(task_type = 'publish', doc, json_extract(doc, '$.resource')) AS resource,
           resource ->> 'project_id' AS project_id, resource ->> 'location' AS location,
           resource ->> 'resource_name' AS resource_id
    FROM tasks
    WHERE verdict = 'valid' AND task_type NOT IN ('projects', 'resources')
)
