-- uses: calls
SELECT regexp_extract(coalesce(user_agent, ''), '^[^ /]*') AS client_name,
       regexp_extract(coalesce(user_agent, ''), '^[^ /]*/([^ ]*)', 1) AS client_version,
       count(*) AS call_count, count(*) FILTER (is_write) AS write_count,
       count(DISTINCT principal) AS principal_count, count(DISTINCT project_id) AS project_count,
       array_to_string(list_sort(list(DISTINCT split_part(method_name, '.', 4))), ',') AS methods,
       max(event_time) AS last_call
FROM calls GROUP BY client_name, client_version
