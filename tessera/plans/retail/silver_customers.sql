-- Silver customers: the newest dated dump, converted, identical rows removed.
-- uses: dated_customer_rows
SELECT DISTINCT client_id, first_name, last_name, email, registration_date, state
FROM dated_customer_rows
WHERE dump_date = (SELECT max(dump_date) FROM dated_customer_rows)
