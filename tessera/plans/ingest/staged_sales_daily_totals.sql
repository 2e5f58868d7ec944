-- uses: stage_sales_avro
SELECT sale_date, count(*) AS records, count(DISTINCT client) AS clients, CAST(sum(price) AS BIGINT) AS revenue,
       count(*) FILTER (WHERE product = 'TV') AS tv_units,
       count(*) FILTER (WHERE purchase_date <> CAST(sale_date AS DATE)) AS other_day
FROM stage_sales_avro GROUP BY sale_date
