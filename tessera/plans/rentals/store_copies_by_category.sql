SELECT i.store_id, fc.category_id, count(*) AS copies,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id)) AS rented_copies
FROM inventory i JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON i.film_id = fc.film_id
GROUP BY i.store_id, fc.category_id
