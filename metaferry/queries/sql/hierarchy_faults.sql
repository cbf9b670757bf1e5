-- uses: walks
SELECT start_id AS node_id, start_type AS node_type, fault,
       CASE fault WHEN 'unknown_type' THEN w.node_id WHEN 'missing_parent' THEN parent_id
            ELSE list_min(met[list_position(met, parent_id):]) END AS culprit_id
FROM (
    SELECT *, CASE WHEN node_type NOT IN ('project', 'folder', 'organization') THEN 'unknown_type'
                   WHEN parent_id NOT IN (SELECT node_id FROM hierarchy_nodes) THEN 'missing_parent'
                   WHEN list_contains(met, parent_id) THEN 'loop' END AS fault
    FROM walks
) w
WHERE fault IS NOT NULL
QUALIFY distance = min(distance) OVER (PARTITION BY start_id)
