WITH cells AS (
  SELECT i.store_id, fc.category_id, count(*) AS rentals
  FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON i.film_id = fc.film_id
  GROUP BY i.store_id, fc.category_id)
SELECT store_id, category_id, rentals,
       rentals / sum(rentals) OVER (PARTITION BY store_id) AS store_share,
       sum(rentals) OVER (PARTITION BY category_id) / sum(rentals) OVER () AS chain_share,
       (rentals / sum(rentals) OVER (PARTITION BY store_id))
         / (sum(rentals) OVER (PARTITION BY category_id) / sum(rentals) OVER ()) AS affinity
FROM cells
