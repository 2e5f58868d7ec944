-- uses: sales_with_buyers
SELECT state, product_name, units,
       units / sum(units) OVER (PARTITION BY state) AS share,
       CAST(row_number() OVER (PARTITION BY state ORDER BY units DESC, product_name ASC) AS INTEGER) AS rank
FROM (SELECT state, product_name, count(*) AS units FROM sales_with_buyers
      WHERE state IS NOT NULL GROUP BY state, product_name) u
