WITH rented AS (
  SELECT f.film_id, f.title, count(r.rental_id) AS rentals
  FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id LEFT JOIN rental r ON r.inventory_id = i.inventory_id
  GROUP BY f.film_id, f.title),
copies AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY film_id, store_id),
senders AS (SELECT * FROM copies QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY copies DESC, store_id) = 1)
SELECT s.store_id, f.film_id, f.title, f.rentals,
       CAST((SELECT sum(copies) FROM copies c WHERE c.film_id = f.film_id) AS BIGINT) AS copies,
       x.store_id AS from_store_id, x.copies AS from_copies
FROM rented f JOIN senders x ON x.film_id = f.film_id, (SELECT DISTINCT store_id FROM inventory) s
WHERE f.rentals > (SELECT avg(rentals) FROM rented)
  AND NOT EXISTS (SELECT 1 FROM copies c WHERE c.film_id = f.film_id AND c.store_id = s.store_id)
