-- Converted rows of every dated customer dump, with the dump date.
SELECT
  CASE WHEN regexp_matches(cid, '^[0-9]+$') THEN TRY_CAST(cid AS BIGINT) END AS client_id,
  FirstName AS first_name,
  LastName AS last_name,
  Email AS email,
  CASE
    WHEN regexp_matches(rd, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(rd, '%Y/%m/%d') AS DATE)
    WHEN regexp_matches(rd, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(rd, '%Y-%m-%d') AS DATE)
    WHEN regexp_matches(rd, '^[0-9]{4}-[A-Za-z]{3}-[0-9]{1,2}$') THEN CAST(try_strptime(rd, '%Y-%b-%d') AS DATE)
  END AS registration_date,
  State AS state,
  label,
  dump_date
FROM (
  SELECT *,
         regexp_replace(Id, '^\s+|\s+$', '', 'g') AS cid,
         regexp_replace(RegistrationDate, '^\s+|\s+$', '', 'g') AS rd,
         CASE WHEN regexp_matches(label, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime(label, '%Y-%m-%d') AS DATE) END AS dump_date
  FROM (SELECT *, regexp_extract(src_file, '(?:^|/)customers/([^/]+)/', 1) AS label FROM customer_dumps) l
) c
WHERE dump_date IS NOT NULL
