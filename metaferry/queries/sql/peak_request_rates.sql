-- uses: calls
SELECT project_id, location, sum(n)::BIGINT AS call_count, count(*) AS active_minutes,
       max(n) AS peak_calls, first(start ORDER BY n DESC, start) AS peak_minute,
       count(*) FILTER (n > 60) AS minutes_over_quota
FROM (
    SELECT split_part(root, '/', 2) AS project_id, split_part(root, '/', 4) AS location,
           date_trunc('minute', event_time) AS start, count(*) AS n
    FROM calls WHERE root IS NOT NULL GROUP BY 1, 2, 3
)
GROUP BY project_id, location
