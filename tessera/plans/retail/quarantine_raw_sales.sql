-- uses: raw_sales_cleaned
SELECT CustomerId, PurchaseDate, Product, Price, src_file,
       clean_client_id IS NULL AS bad_client_id, clean_date IS NULL AS bad_date, clean_price IS NULL AS bad_price
FROM raw_sales_cleaned
WHERE clean_client_id IS NULL OR clean_date IS NULL OR clean_price IS NULL
