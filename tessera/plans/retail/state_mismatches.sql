-- uses: silver_customers
SELECT regexp_replace(c.state, '^\s+|\s+$', '', 'g') AS customer_state,
       regexp_replace(p.state, '^\s+|\s+$', '', 'g') AS profile_state,
       count(*) AS matches, count(DISTINCT c.client_id) AS customers
FROM silver_customers c JOIN user_profiles p ON c.email = p.email
WHERE c.state IS NOT NULL AND regexp_replace(c.state, '^\s+|\s+$', '', 'g') <> ''
  AND regexp_replace(c.state, '^\s+|\s+$', '', 'g') <> regexp_replace(p.state, '^\s+|\s+$', '', 'g')
GROUP BY 1, 2
