-- uses: silver_sales
SELECT month, count(*) AS buyers, count(*) FILTER (WHERE month = first_month) AS new_buyers,
       count(*) FILTER (WHERE month <> first_month) AS returning_buyers
FROM (SELECT client_id, month, min(month) OVER (PARTITION BY client_id) AS first_month
      FROM (SELECT DISTINCT client_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month
            FROM silver_sales WHERE client_id IS NOT NULL AND purchase_date IS NOT NULL) m) f
GROUP BY month
