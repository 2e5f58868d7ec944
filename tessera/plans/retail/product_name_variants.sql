SELECT normal_name, raw_name, rows FROM (
  SELECT lower(regexp_replace(Product, '^\s+|\s+$', '', 'g')) AS normal_name, Product AS raw_name, count(*) AS rows,
         count(*) OVER (PARTITION BY lower(regexp_replace(Product, '^\s+|\s+$', '', 'g'))) AS spellings
  FROM raw_sales GROUP BY Product) v
WHERE spellings >= 2
