-- uses: category_payments
SELECT category_id, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY category_id ORDER BY month) AS DECIMAL(38,2)) AS cumulative_revenue
FROM (SELECT category_id, CAST(date_trunc('month', payment_date) AS DATE) AS month,
             CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
      FROM category_payments GROUP BY category_id, month) m
