-- uses: category_payments
SELECT category_id, category_name, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM category_payments GROUP BY category_id, category_name
ORDER BY revenue DESC, category_id ASC LIMIT 1
