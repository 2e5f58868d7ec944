SELECT rental_id, rental_date, inventory_id, customer_id FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
