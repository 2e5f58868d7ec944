WITH l AS (
  SELECT *, regexp_extract(src_file, '(?:^|/)customers/([^/]+)/', 1) AS label FROM customer_dumps),
d AS (
  SELECT label, CAST(try_strptime(label, '%Y-%m-%d') AS DATE) AS dump_date FROM (SELECT DISTINCT label FROM l) x
  WHERE regexp_matches(label, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'))
SELECT Id, FirstName, LastName, Email, RegistrationDate, State, src_file FROM l
WHERE label = (SELECT arg_max(label, dump_date) FROM d WHERE dump_date IS NOT NULL)
