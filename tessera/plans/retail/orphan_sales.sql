-- uses: silver_sales, silver_customers
SELECT client_id, count(*) AS sales, sum(price) AS revenue, min(purchase_date) AS first_date,
       max(purchase_date) AS last_date
FROM silver_sales s
WHERE client_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.client_id = s.client_id)
GROUP BY client_id
