SELECT month, count(*) AS renters, count(*) FILTER (WHERE month = first_month) AS new_renters,
       count(*) FILTER (WHERE month <> first_month) AS returning_renters
FROM (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS first_month
      FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM rental) m) f
GROUP BY month
