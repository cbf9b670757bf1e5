-- uses: calls
SELECT home_project AS caller_project, project_id AS owner_project, count(*) AS call_count,
       count(*) FILTER (is_write) AS write_count, count(DISTINCT principal) AS account_count,
       count(DISTINCT root) AS resource_count, max(event_time) AS last_call
FROM calls WHERE home_project <> project_id GROUP BY ALL
