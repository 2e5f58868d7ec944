-- Payment rows reached by each category through film, copy and rental.
SELECT c.category_id, c.name AS category_name, p.amount, p.payment_date, r.rental_id
FROM film f JOIN film_category fc ON f.film_id = fc.film_id JOIN category c ON fc.category_id = c.category_id
JOIN inventory i ON f.film_id = i.film_id JOIN rental r ON i.inventory_id = r.inventory_id
JOIN payment p ON r.rental_id = p.rental_id
