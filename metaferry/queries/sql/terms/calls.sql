-- uses: tracked_rows
SELECT DISTINCT ON (insert_id, event_time) * FROM tracked_rows
