SELECT a.actor_id, a.first_name || ' ' || a.last_name AS actor, count(*) AS films
FROM actor a JOIN film_actor fa ON a.actor_id = fa.actor_id JOIN film f ON fa.film_id = f.film_id
JOIN film_category fc ON f.film_id = fc.film_id JOIN category c ON fc.category_id = c.category_id
WHERE c.name = 'Children'
GROUP BY a.actor_id, a.first_name, a.last_name
ORDER BY films DESC, a.actor_id ASC LIMIT 3
