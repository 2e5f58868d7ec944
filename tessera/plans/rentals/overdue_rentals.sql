SELECT r.rental_id, f.film_id, r.customer_id, r.rental_date, r.return_date,
       CAST(floor(epoch_us(r.return_date - (r.rental_date + to_days(f.rental_duration))) / 86400000000.0) AS INTEGER) AS days_late
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
WHERE r.return_date IS NULL OR r.return_date > r.rental_date + to_days(f.rental_duration)
