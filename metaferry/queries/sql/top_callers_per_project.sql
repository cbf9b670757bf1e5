-- uses: calls
SELECT project_id,
       row_number() OVER (PARTITION BY project_id ORDER BY count(*) DESC, principal)::INTEGER
           AS caller_rank,
       principal, count(*) AS call_count,
       count(*) / sum(count(*)) OVER (PARTITION BY project_id) AS call_share,
       max(event_time) AS last_call
FROM calls WHERE principal IS NOT NULL
GROUP BY project_id, principal
QUALIFY caller_rank <= 5
