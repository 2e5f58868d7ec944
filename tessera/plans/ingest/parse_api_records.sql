-- uses: latest_api_responses
SELECT source_id, sale_date, page, CAST(i AS INTEGER) AS pos,
       el->>'client' AS client, el->>'purchase_date' AS purchase_date, el->>'product' AS product,
       el->>'price' AS price,
       coalesce(len(list_filter(json_keys(el), lambda k: k NOT IN ('client', 'purchase_date', 'product', 'price'))) > 0, false)
         AS has_extra_keys
FROM (SELECT r.*, i, json_extract(body, '$[' || i || ']') AS el
      FROM latest_api_responses r, LATERAL (SELECT unnest(range(CAST(json_array_length(r.body) AS BIGINT))) AS i) t
      WHERE r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'ARRAY') x
