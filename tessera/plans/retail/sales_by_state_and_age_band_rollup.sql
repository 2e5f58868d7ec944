-- uses: sales_with_buyers
SELECT CASE grouping(state, age_band) WHEN 0 THEN 'detail' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, age_band, count(*) AS purchases, sum(price) AS revenue
FROM (SELECT *, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band FROM sales_with_buyers) b
GROUP BY ROLLUP (state, age_band)
