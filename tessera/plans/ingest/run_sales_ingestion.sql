-- uses: extract_sales_pages, stage_sales_avro
SELECT e.source_id, e.sale_date, e.pages_landed, e.records_landed, coalesce(s.staged, 0) AS staged,
       e.records_landed - coalesce(s.staged, 0) AS quarantined, e.failed
FROM extract_sales_pages e
LEFT JOIN (SELECT source_id, sale_date, count(*) AS staged FROM stage_sales_avro GROUP BY ALL) s
  USING (source_id, sale_date)
