-- uses: searches
SELECT *, NULL::VARCHAR AS next_page_token, DATE '2025-03-31' AS created_at FROM searches
