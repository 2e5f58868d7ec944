SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, count(*) AS rentals,
       count(DISTINCT r.customer_id) AS customers, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(38,2)) AS revenue
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN (SELECT rental_id, sum(amount) AS amount FROM payment WHERE rental_id IS NOT NULL GROUP BY rental_id) p
  ON p.rental_id = r.rental_id
GROUP BY i.store_id, month
