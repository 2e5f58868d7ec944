-- uses: silver_sales
SELECT product_name, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE days >= 2) AS multi_day_buyers
FROM (SELECT product_name, client_id, count(*) AS n, count(DISTINCT purchase_date) AS days
      FROM silver_sales WHERE client_id IS NOT NULL GROUP BY product_name, client_id) p
GROUP BY product_name
