-- uses: walks
SELECT start_id AS node_id, w.node_id AS ancestor_id, start_type AS node_type,
       w.node_type AS ancestor_type, distance
FROM walks w WHERE distance > 0
