-- uses: raw_sales_cleaned
SELECT folder, count(*) AS rows,
  count(*) FILTER (WHERE clean_client_id IS NULL) AS bad_client_ids,
  count(*) FILTER (WHERE clean_date IS NULL) AS bad_dates,
  count(*) FILTER (WHERE clean_price IS NULL) AS bad_prices,
  count(*) - count(DISTINCT (CustomerId, PurchaseDate, Product, Price, src_file)) AS repeats,
  count(*) FILTER (WHERE clean_date < folder_date) AS late_rows
FROM (SELECT *, regexp_extract(src_file, '(?:^|/)sales/([^/]+)/', 1) AS folder,
             CAST(try_strptime(regexp_extract(src_file, '(?:^|/)sales/([^/]+)/', 1), '%Y-%m-%d') AS DATE) AS folder_date
      FROM raw_sales_cleaned) f
GROUP BY folder
