-- One response per (source, day, page); the latest fetch wins.
SELECT source_id, sale_date, page, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body
FROM api_sale_pages GROUP BY source_id, sale_date, page
