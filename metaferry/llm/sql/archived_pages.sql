SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || hex[n // 4 * 5 + 1:n // 4 * 5 + 5])::BIGINT >> (15 - n % 4 * 5)) & 31)
           ]
           FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to, target_uri,
       'GET ' || coalesce(nullif(regexp_extract(target_uri, '^(?:[^:/?#]+://[^/?#]*)?([^#]*)', 1), ''),
                          '/') || ' HTTP/1.1' AS request_line
FROM (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
           regexp_replace(coalesce(url, 'about:blank'), '[\x00-\x20\x7F]', '%20', 'g') AS target_uri,
           min(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
