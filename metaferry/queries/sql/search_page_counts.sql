-- uses: searches search_hits
SELECT scope, resource_type, s.is_transferred, s.is_public, count(live_name) AS hit_count,
       greatest(ceil(count(live_name) / 500), 1)::BIGINT AS page_count
FROM searches s
LEFT JOIN search_hits h
       ON h.project_id = s.scope AND lower(h.kind) = s.resource_type
      AND (h.managing_system = 'TARGET') = s.is_transferred
      AND h.is_publicly_readable IS NOT DISTINCT FROM s.is_public
GROUP BY ALL
