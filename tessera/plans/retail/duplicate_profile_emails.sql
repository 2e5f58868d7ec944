SELECT email, count(*) AS profiles, count(DISTINCT state) AS states, count(DISTINCT phone_number) AS phones
FROM user_profiles GROUP BY email HAVING count(*) >= 2
