-- Exact distinct renters; the query's estimates are compared within tolerance.
SELECT i.film_id, count(*) AS rentals, count(DISTINCT r.customer_id) AS renters
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY i.film_id
