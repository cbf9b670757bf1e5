-- uses: replayed_tasks
SELECT * FROM replayed_tasks
