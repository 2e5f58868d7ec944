-- Silver sales joined to gold buyers, with the buyer's age at purchase.
-- uses: silver_sales, gold_profiles_enriched
SELECT s.client_id, s.purchase_date, s.product_name, s.price, g.state, g.birth_date,
  CAST(year(s.purchase_date) - year(g.birth_date)
       - CASE WHEN month(s.purchase_date) < month(g.birth_date)
                OR (month(s.purchase_date) = month(g.birth_date) AND day(s.purchase_date) < day(g.birth_date))
              THEN 1 ELSE 0 END AS INTEGER) AS age
FROM silver_sales s JOIN gold_profiles_enriched g ON s.client_id = g.client_id
