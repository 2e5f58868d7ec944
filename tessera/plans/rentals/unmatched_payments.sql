SELECT payment_id, rental_id, amount, payment_date,
       CASE WHEN rental_id IS NULL THEN 'no_rental_id' ELSE 'unknown_rental' END AS reason
FROM payment p WHERE rental_id IS NULL OR NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
