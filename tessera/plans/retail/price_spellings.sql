-- uses: raw_sales_cleaned
SELECT Price AS raw_price, any_value(clean_price) AS price, count(*) AS rows
FROM raw_sales_cleaned GROUP BY Price
