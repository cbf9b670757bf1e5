-- uses: current_resources calls
SELECT kind, r.resource_name, is_transferred, count(root) AS call_count,
       count(*) FILTER (is_write) AS write_count, count(DISTINCT principal) AS principal_count,
       count(DISTINCT log_date) AS active_days, max(event_time) AS last_call,
       (DATE '2025-03-31' - max(log_date))::INTEGER AS idle_days
FROM current_resources r LEFT JOIN calls ON root = r.resource_name
GROUP BY ALL
