-- Reachability over actor pairs that share a film.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT a.actor_id AS a, b.actor_id AS b
  FROM film_actor a JOIN film_actor b ON a.film_id = b.film_id
  WHERE a.actor_id IN (SELECT actor_id FROM actor) AND b.actor_id IN (SELECT actor_id FROM actor)),
reach(a, b) AS (
  SELECT actor_id, actor_id FROM actor
  UNION
  SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a)
SELECT a AS actor_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
