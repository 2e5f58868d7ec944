-- uses: sales_with_buyers
SELECT state, purchase_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY state ORDER BY purchase_date) AS BIGINT) AS cumulative_revenue
FROM (SELECT state, purchase_date, CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue
      FROM sales_with_buyers WHERE state IS NOT NULL AND purchase_date IS NOT NULL
      GROUP BY state, purchase_date) d
