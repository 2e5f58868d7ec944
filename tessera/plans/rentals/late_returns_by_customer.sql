-- uses: overdue_rentals
SELECT customer_id, count(days_late) AS late_returns, CAST(coalesce(sum(days_late), 0) AS BIGINT) AS days_late,
       count(*) FILTER (WHERE return_date IS NULL) AS open_rentals
FROM overdue_rentals GROUP BY customer_id
ORDER BY days_late DESC, customer_id ASC LIMIT 10
