-- uses: silver_sales
WITH items AS (
  SELECT DISTINCT client_id, purchase_date, lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) AS product
  FROM silver_sales WHERE client_id IS NOT NULL AND purchase_date IS NOT NULL),
holding AS (SELECT product, count(*) AS n FROM items GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.client_id = b.client_id AND a.purchase_date = b.purchase_date AND a.product < b.product
  GROUP BY ALL)
SELECT product_a, product_b, baskets,
       CAST(baskets AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT client_id, purchase_date FROM items)) / a.n / b.n AS lift
FROM pairs JOIN holding a ON a.product = product_a JOIN holding b ON b.product = product_b
