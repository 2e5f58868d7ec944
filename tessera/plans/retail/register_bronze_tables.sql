SELECT CustomerId, PurchaseDate, Product, Price FROM raw_sales
