-- uses: sales_with_buyers
SELECT state, count(*) AS purchases
FROM sales_with_buyers
WHERE product_name = 'TV' AND month(purchase_date) = 9 AND day(purchase_date) BETWEEN 1 AND 10
  AND age BETWEEN 20 AND 30 AND state IS NOT NULL
GROUP BY state
ORDER BY purchases DESC, state ASC
LIMIT 1
