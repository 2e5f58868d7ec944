WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
pairs AS (
  SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS films
  FROM fa a JOIN fa b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
  GROUP BY a.actor_id, b.actor_id ORDER BY films DESC, actor_a, actor_b LIMIT 10)
SELECT p.actor_a, p.actor_b, x.first_name || ' ' || x.last_name AS name_a, y.first_name || ' ' || y.last_name AS name_b, p.films
FROM pairs p LEFT JOIN actor x ON x.actor_id = p.actor_a LEFT JOIN actor y ON y.actor_id = p.actor_b
