-- uses: silver_customers
SELECT client_id, count(*) AS rows, count(DISTINCT email) AS emails,
       count(*) FILTER (WHERE registration_date IS NULL) AS null_dates
FROM silver_customers WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) >= 2
