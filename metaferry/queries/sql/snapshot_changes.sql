-- uses: daily_resources snapshot_dates
WITH earlier AS (
    SELECT kind, resource_name, next_date AS created_at, is_transferred, is_public
    FROM daily_resources JOIN snapshot_dates USING (kind, created_at)
), changes AS (
    SELECT kind, resource_name, created_at, unnest([
               CASE WHEN a.is_transferred IS NULL THEN 'added'
                    WHEN b.is_transferred IS NULL THEN 'removed'
                    WHEN b.is_transferred > a.is_transferred THEN 'transferred'
                    WHEN b.is_transferred < a.is_transferred THEN 'reverted' END,
               CASE WHEN b.is_public > a.is_public THEN 'published'
                    WHEN b.is_public < a.is_public THEN 'hidden' END
           ]) AS change_type
    FROM earlier a FULL JOIN daily_resources b USING (kind, resource_name, created_at)
)
SELECT c.*, previous_date
FROM changes c JOIN snapshot_dates USING (kind, created_at)
WHERE change_type IS NOT NULL AND previous_date IS NOT NULL
