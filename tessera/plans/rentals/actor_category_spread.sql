WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
per_cat AS (SELECT fa.actor_id, fc.category_id, count(*) AS n FROM fa JOIN fc USING (film_id) GROUP BY 1, 2),
top AS (SELECT actor_id, count(*) AS categories, arg_min(category_id, (-n, category_id)) AS top_category
        FROM per_cat GROUP BY actor_id)
SELECT a.actor_id, coalesce(f.films, 0) AS films, coalesce(t.categories, 0) AS categories, t.top_category
FROM actor a
LEFT JOIN (SELECT actor_id, count(*) AS films FROM fa GROUP BY actor_id) f USING (actor_id)
LEFT JOIN top t USING (actor_id)
