SELECT c.category_id, c.name AS category_name, count(*) AS films
FROM film f JOIN film_category fc ON f.film_id = fc.film_id JOIN category c ON fc.category_id = c.category_id
GROUP BY c.category_id, c.name
ORDER BY films DESC, c.category_id ASC
