-- uses: daily_resources project_ancestors snapshot_dates
WITH counted AS (
    SELECT ancestor_type, ancestor_id, kind, created_at, count(*) FILTER (NOT is_transferred) AS n
    FROM daily_resources JOIN project_ancestors USING (project_id) GROUP BY ALL
), fitted AS (
    SELECT ancestor_type, ancestor_id, kind, arg_max(coalesce(n, 0), created_at) AS remaining,
           if(count(*) > 1, regr_slope(coalesce(n, 0), created_at - DATE '2025-03-31'), NULL)
               AS slope
    FROM (SELECT DISTINCT ancestor_type, ancestor_id, kind FROM counted)
    JOIN snapshot_dates USING (kind)
    LEFT JOIN counted USING (ancestor_type, ancestor_id, kind, created_at)
    GROUP BY ancestor_type, ancestor_id, kind
)
SELECT * EXCLUDE (slope), if(abs(slope) < 1e-9, 0, slope) AS daily_change,
       CASE WHEN remaining = 0 THEN 0 WHEN daily_change < 0 THEN remaining / -daily_change END
           AS days_left
FROM fitted
