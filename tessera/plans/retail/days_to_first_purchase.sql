-- uses: silver_sales, silver_customers
SELECT c.client_id, c.registration_date, s.first_purchase,
       CAST(s.first_purchase - c.registration_date AS INTEGER) AS days
FROM (SELECT client_id, min(registration_date) AS registration_date FROM silver_customers
      WHERE client_id IS NOT NULL GROUP BY client_id) c
LEFT JOIN (SELECT client_id, min(purchase_date) AS first_purchase FROM silver_sales
           WHERE client_id IS NOT NULL GROUP BY client_id) s ON c.client_id = s.client_id
