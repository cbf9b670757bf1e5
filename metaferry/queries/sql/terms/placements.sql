-- uses: walks
SELECT start_id AS project_id,
       list(upper(node_type) || ':' || node_id ORDER BY distance)
           FILTER (distance > 0 AND node_type <> 'project') AS elements,
       coalesce(array_to_string(elements, '/'), '') AS ancestry
FROM walks
GROUP BY start_id
HAVING bool_or(parent_id IS NULL)
   AND bool_and(distance = 0 OR node_type IN ('project', 'folder', 'organization'))
