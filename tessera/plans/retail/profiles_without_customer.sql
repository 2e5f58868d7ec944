-- uses: silver_customers
SELECT state, birth_date, full_name, phone_number, email FROM user_profiles p
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.email = p.email)
