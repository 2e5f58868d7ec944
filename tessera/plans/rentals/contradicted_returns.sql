SELECT rental_id, inventory_id, customer_id, rental_date, return_date, next_rental_id, next_rental_date
FROM (SELECT *, lead(rental_id) OVER w AS next_rental_id, lead(rental_date) OVER w AS next_rental_date
      FROM rental WINDOW w AS (PARTITION BY inventory_id ORDER BY rental_date, rental_id)) r
WHERE next_rental_id IS NOT NULL AND (return_date IS NULL OR return_date > next_rental_date)
