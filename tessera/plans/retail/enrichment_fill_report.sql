-- uses: silver_customers, gold_profiles_enriched
WITH b AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE first_name IS NULL OR regexp_replace(first_name, '^\s+|\s+$', '', 'g') = '') AS f,
    count(*) FILTER (WHERE last_name IS NULL OR regexp_replace(last_name, '^\s+|\s+$', '', 'g') = '') AS l,
    count(*) FILTER (WHERE state IS NULL OR regexp_replace(state, '^\s+|\s+$', '', 'g') = '') AS s
  FROM silver_customers),
a AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE first_name IS NULL OR regexp_replace(first_name, '^\s+|\s+$', '', 'g') = '') AS f,
    count(*) FILTER (WHERE last_name IS NULL OR regexp_replace(last_name, '^\s+|\s+$', '', 'g') = '') AS l,
    count(*) FILTER (WHERE state IS NULL OR regexp_replace(state, '^\s+|\s+$', '', 'g') = '') AS s,
    count(*) FILTER (WHERE birth_date IS NULL) AS bd
  FROM gold_profiles_enriched)
SELECT 'first_name' AS field, b.n AS rows_before, b.f AS missing_before, a.n AS rows_after, a.f AS missing_after FROM a, b
UNION ALL SELECT 'last_name', b.n, b.l, a.n, a.l FROM a, b
UNION ALL SELECT 'state', b.n, b.s, a.n, a.s FROM a, b
UNION ALL SELECT 'birth_date', b.n, b.n, a.n, a.bd FROM a, b
