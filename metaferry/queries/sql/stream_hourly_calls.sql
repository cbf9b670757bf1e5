-- uses: calls
SELECT date_trunc('hour', event_time) AS hour_start, resource_type, count(*) AS call_count,
       count(*) FILTER (is_write) AS write_count, count(*) FILTER (is_failure) AS failed_count
FROM calls GROUP BY ALL
