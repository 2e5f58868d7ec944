-- uses: raw_sales_cleaned
SELECT PurchaseDate AS raw_date, any_value(clean_date) AS parsed_date, count(*) AS rows
FROM raw_sales_cleaned GROUP BY PurchaseDate
