-- uses: sales_with_buyers
SELECT state, count(*) AS purchases, sum(price) AS revenue, count(DISTINCT client_id) AS buyers
FROM sales_with_buyers GROUP BY state
