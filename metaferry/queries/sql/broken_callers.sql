-- uses: calls daily_resources
SELECT root AS resource_name, principal, transferred_on,
       count(*) FILTER (log_date < transferred_on) AS calls_before,
       count(*) FILTER (log_date < transferred_on AND is_failure) AS failed_before,
       count(*) FILTER (log_date > transferred_on) AS calls_after,
       count(*) FILTER (log_date > transferred_on AND is_failure) AS failed_after
FROM calls JOIN (
    SELECT resource_name AS root, min(created_at) AS transferred_on
    FROM daily_resources WHERE is_transferred GROUP BY ALL
) USING (root)
WHERE principal IS NOT NULL
GROUP BY root, principal, transferred_on
HAVING calls_before > 0 AND calls_after > 0
   AND failed_after / calls_after > failed_before / calls_before
