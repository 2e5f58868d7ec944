-- uses: sales_with_buyers
SELECT state, age, count(*) AS purchases, sum(price) AS revenue
FROM sales_with_buyers GROUP BY state, age
