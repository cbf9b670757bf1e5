SELECT *, list_filter(ancestry, lambda a: a.type IS NOT NULL AND a.id IS NOT NULL) AS ancestors,
       coalesce(array_to_string([a.type || ':' || a.id FOR a IN ancestors], '/'), '')
           AS ancestry_text,
       [a.id FOR a IN ancestors IF a.type = 'ORGANIZATION'][1] AS organization_id
FROM project_snapshots
WHERE created_at <= DATE '2025-03-31'
