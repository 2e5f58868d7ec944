WITH l AS (
  SELECT regexp_extract(src_file, '(?:^|/)customers/([^/]+)/', 1) AS label, Id FROM customer_dumps),
g AS (
  SELECT label,
         CASE WHEN regexp_matches(label, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime(label, '%Y-%m-%d') AS DATE) END AS dump_date,
         count(*) AS row_count, count(DISTINCT Id) AS customers
  FROM l GROUP BY label)
SELECT label, dump_date, row_count, customers,
       coalesce(dump_date = (SELECT max(dump_date) FROM g), false) AS is_latest
FROM g
