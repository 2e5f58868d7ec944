-- Exact distinct buyers; the query's estimates are compared within tolerance.
-- uses: sales_with_buyers
SELECT state, purchase_date, count(DISTINCT client_id) AS buyers
FROM sales_with_buyers WHERE state IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY state, purchase_date
