-- uses: silver_customers
SELECT client_id, email, first_name, last_name, state,
  CAST((CASE WHEN first_name IS NULL OR regexp_replace(first_name, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END)
     + (CASE WHEN last_name IS NULL OR regexp_replace(last_name, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END)
     + (CASE WHEN state IS NULL OR regexp_replace(state, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END) AS INTEGER)
    AS missing_fields
FROM silver_customers c
WHERE NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.email = c.email)
