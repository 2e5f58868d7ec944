SELECT CustomerId, PurchaseDate, Product, Price, src_file, count(*) AS copies
FROM raw_sales GROUP BY CustomerId, PurchaseDate, Product, Price, src_file HAVING count(*) >= 2
