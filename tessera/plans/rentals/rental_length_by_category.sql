SELECT c.category_id, count(*) AS rentals,
       avg(epoch_us(r.return_date - r.rental_date) / 3600000000.0) AS avg_hours,
       max(epoch_us(r.return_date - r.rental_date) / 3600000000.0) AS max_hours
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
JOIN film_category fc ON f.film_id = fc.film_id JOIN category c ON fc.category_id = c.category_id
WHERE r.return_date IS NOT NULL
GROUP BY c.category_id
