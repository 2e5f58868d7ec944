-- uses: silver_sales, gold_profiles_enriched
WITH people AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, client_id, first_name, last_name
  FROM gold_profiles_enriched WHERE regexp_replace(email, '^\s+|\s+$', '', 'g') <> ''),
named AS (
  SELECT * FROM people
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY
    CAST(coalesce(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') = '' AS INTEGER)
      + CAST(coalesce(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') = '' AS INTEGER),
    client_id NULLS LAST, first_name NULLS LAST, last_name NULLS LAST) = 1),
bought AS (
  SELECT p.email, count(*) AS purchases, max(s.purchase_date) AS last_purchase
  FROM (SELECT DISTINCT email, client_id FROM people) p JOIN silver_sales s ON s.client_id = p.client_id
  GROUP BY p.email)
SELECT n.email, n.first_name, n.last_name,
       (SELECT count(DISTINCT client_id) FROM people p WHERE p.email = n.email) AS clients, b.purchases, b.last_purchase
FROM named n JOIN bought b ON b.email = n.email
