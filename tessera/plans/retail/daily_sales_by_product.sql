-- uses: silver_sales
SELECT purchase_date, product_name, count(*) AS units, sum(price) AS revenue,
       count(DISTINCT client_id) AS buyers
FROM silver_sales GROUP BY purchase_date, product_name
