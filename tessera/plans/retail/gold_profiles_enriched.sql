-- Gold as specified: customer values kept, gaps filled from the profile.
-- uses: silver_customers, silver_user_profiles
SELECT c.client_id, c.email, c.registration_date,
  CASE WHEN c.state IS NULL OR regexp_replace(c.state, '^\s+|\s+$', '', 'g') = '' THEN p.state ELSE c.state END AS state,
  p.birth_date, p.phone_number,
  CASE WHEN c.first_name IS NULL OR regexp_replace(c.first_name, '^\s+|\s+$', '', 'g') = ''
       THEN string_split(p.full_name, ' ')[1] ELSE c.first_name END AS first_name,
  CASE WHEN c.last_name IS NULL OR regexp_replace(c.last_name, '^\s+|\s+$', '', 'g') = ''
       THEN string_split(p.full_name, ' ')[2] ELSE c.last_name END AS last_name
FROM silver_customers c LEFT JOIN silver_user_profiles p ON c.email = p.email
