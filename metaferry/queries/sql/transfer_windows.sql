-- uses: calls
SELECT project_id, start_hour, count(*) FILTER (is_inside AND is_write) AS window_writes,
       count(*) FILTER (is_inside) AS window_calls, count(*) FILTER (is_write) AS write_count
FROM (
    SELECT *, (hour(event_time) + 24 - start_hour) % 24 < 4 AS is_inside
    FROM (SELECT *, unnest(range(24)) AS start_hour FROM calls)
)
GROUP BY project_id, start_hour
QUALIFY row_number() OVER (
    PARTITION BY project_id ORDER BY window_writes, window_calls, start_hour
) = 1
