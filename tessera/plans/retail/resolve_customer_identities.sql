-- Reachability over id pairs that share a normalised email or a profile phone.
-- uses: silver_customers
WITH RECURSIVE ids AS (
  SELECT DISTINCT client_id FROM silver_customers WHERE client_id IS NOT NULL),
keys AS (
  SELECT DISTINCT client_id, 'email:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k
  FROM silver_customers WHERE client_id IS NOT NULL AND email IS NOT NULL
  UNION
  SELECT DISTINCT c.client_id, 'phone:' || p.phone_number
  FROM silver_customers c JOIN user_profiles p ON c.email = p.email WHERE c.client_id IS NOT NULL),
pairs AS (
  SELECT DISTINCT a.client_id AS a, b.client_id AS b FROM keys a JOIN keys b ON a.k = b.k),
reach(a, b) AS (
  SELECT client_id, client_id FROM ids
  UNION
  SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a)
SELECT a AS client_id, min(b) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY a
