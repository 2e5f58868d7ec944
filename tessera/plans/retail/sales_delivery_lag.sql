-- uses: raw_sales_cleaned
SELECT folder, lag_days, count(*) AS rows FROM (
  SELECT regexp_extract(src_file, '(?:^|/)sales/([^/]+)/', 1) AS folder,
         CAST(CAST(try_strptime(regexp_extract(src_file, '(?:^|/)sales/([^/]+)/', 1), '%Y-%m-%d') AS DATE)
              - clean_date AS INTEGER) AS lag_days
  FROM raw_sales_cleaned) l
WHERE lag_days IS NOT NULL
GROUP BY folder, lag_days
