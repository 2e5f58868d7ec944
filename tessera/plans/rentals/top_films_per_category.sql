SELECT category_id, CAST(rank AS INTEGER) AS rank, film_id, title, rentals FROM (
  SELECT category_id, film_id, title, rentals,
         row_number() OVER (PARTITION BY category_id ORDER BY rentals DESC, film_id ASC) AS rank
  FROM (SELECT c.category_id, f.film_id, f.title, count(*) AS rentals
        FROM film f JOIN film_category fc ON f.film_id = fc.film_id JOIN category c ON fc.category_id = c.category_id
        JOIN inventory i ON f.film_id = i.film_id JOIN rental r ON i.inventory_id = r.inventory_id
        GROUP BY c.category_id, f.film_id, f.title) x) y
WHERE rank <= 3
