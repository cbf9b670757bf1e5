-- uses: resource_rows
SELECT * FROM resource_rows
WHERE created_at <= DATE '2025-03-31'
QUALIFY created_at = max(created_at) OVER (PARTITION BY kind)
