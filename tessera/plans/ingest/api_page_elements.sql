-- Elements of landed pages with their zero-based position.
-- uses: landed_api_pages
SELECT source_id, sale_date, page, CAST(i AS INTEGER) AS pos, json_extract(body, '$[' || i || ']') AS el
FROM landed_api_pages, LATERAL (SELECT unnest(range(CAST(records AS BIGINT))) AS i) t
