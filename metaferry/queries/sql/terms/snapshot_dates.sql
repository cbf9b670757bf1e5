-- uses: daily_resources
SELECT kind, created_at,
       lag(created_at) OVER (PARTITION BY kind ORDER BY created_at) AS previous_date,
       lead(created_at) OVER (PARTITION BY kind ORDER BY created_at) AS next_date
FROM (SELECT DISTINCT kind, created_at FROM daily_resources)
