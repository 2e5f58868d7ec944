-- uses: dated_customer_rows
SELECT client_id, first_name, last_name, email, registration_date, state, dump_date AS last_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY dump_date DESC,
           registration_date IS NULL, email ASC NULLS LAST, first_name ASC NULLS LAST,
           last_name ASC NULLS LAST, state ASC NULLS LAST) AS rn
  FROM dated_customer_rows WHERE client_id IS NOT NULL) r
WHERE rn = 1
