SELECT r.customer_id, r.rentals, CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid
FROM (SELECT customer_id, count(*) AS rentals FROM rental GROUP BY customer_id
      ORDER BY rentals DESC, customer_id ASC LIMIT 10) r
LEFT JOIN (SELECT customer_id, sum(amount) AS paid FROM payment GROUP BY customer_id) p USING (customer_id)
