-- uses: daily_resources snapshot_dates
WITH numbered AS (
    SELECT r.*, next_date, count(*) FILTER (same.kind IS NULL) OVER (
               PARTITION BY r.kind, r.resource_name ORDER BY r.created_at) AS period
    FROM daily_resources r
    JOIN snapshot_dates d ON d.kind = r.kind AND d.created_at = r.created_at
    LEFT JOIN daily_resources same
      ON same.kind = r.kind AND same.resource_name = r.resource_name
     AND same.created_at = previous_date AND same.is_transferred = r.is_transferred
     AND same.is_public IS NOT DISTINCT FROM r.is_public
)
SELECT kind, resource_name, min(created_at) AS valid_from,
       last(next_date ORDER BY created_at) AS valid_to, is_transferred, is_public,
       count(*) AS snapshot_count
FROM numbered GROUP BY kind, resource_name, period, is_transferred, is_public
