SELECT f.rating, count(*) AS rentals, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(p.amount), 0) AS DOUBLE) / count(*) AS avg_per_rental
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
LEFT JOIN (SELECT rental_id, sum(amount) AS amount FROM payment WHERE rental_id IS NOT NULL GROUP BY rental_id) p
  ON p.rental_id = r.rental_id
GROUP BY f.rating
