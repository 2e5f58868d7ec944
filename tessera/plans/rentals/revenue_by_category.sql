-- uses: category_payments
SELECT category_id, category_name, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS payments,
       count(DISTINCT rental_id) AS rentals
FROM category_payments GROUP BY category_id, category_name
