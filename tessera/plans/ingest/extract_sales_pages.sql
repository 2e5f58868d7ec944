-- uses: api_day_outcomes, landed_api_pages
SELECT o.source_id, o.sale_date, CAST(count(l.page) AS INTEGER) AS pages_landed,
       CAST(coalesce(sum(l.records), 0) AS BIGINT) AS records_landed, o.stop_status,
       coalesce(o.stop_status NOT IN (200, 404), false) AS failed
FROM api_day_outcomes o LEFT JOIN landed_api_pages l USING (source_id, sale_date)
GROUP BY o.source_id, o.sale_date, o.stop_status
