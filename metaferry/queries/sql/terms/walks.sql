-- Every step of the way up from every node; step 0 is the node itself.
WITH RECURSIVE steps AS (
    SELECT node_id AS start_id, node_type AS start_type, node_id, node_type, parent_id,
           0 AS distance, [node_id] AS met
    FROM hierarchy_nodes
    UNION ALL
    SELECT s.start_id, s.start_type, n.node_id, n.node_type, n.parent_id,
           s.distance + 1, list_append(s.met, n.node_id)
    FROM steps s JOIN hierarchy_nodes n ON n.node_id = s.parent_id
    WHERE NOT list_contains(s.met, n.node_id)
)
SELECT * FROM steps
