-- Silver profiles with a typed birth date.
SELECT state, CAST(strptime(birth_date, '%Y-%m-%d') AS DATE) AS birth_date, full_name, phone_number, email
FROM user_profiles
