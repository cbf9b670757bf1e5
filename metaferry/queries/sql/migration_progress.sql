-- uses: daily_resources resource_rows
SELECT kind, created_at, count(*) AS resource_count, project_count,
       count(*) FILTER (is_transferred) AS transferred_count,
       count(*) FILTER (says_private AND NOT is_public) AS private_count,
       transferred_count / resource_count AS transferred_share,
       transferred_count - lag(transferred_count) OVER (PARTITION BY kind ORDER BY created_at)
           AS transferred_change
FROM daily_resources JOIN (
    SELECT kind, created_at, count(DISTINCT project_id) AS project_count
    FROM resource_rows GROUP BY ALL
) USING (kind, created_at)
GROUP BY kind, created_at, project_count
