-- uses: silver_sales
SELECT client_id, sum(price) AS revenue, count(*) AS purchases
FROM silver_sales WHERE client_id IS NOT NULL AND price IS NOT NULL
GROUP BY client_id ORDER BY revenue DESC, client_id ASC LIMIT 10
