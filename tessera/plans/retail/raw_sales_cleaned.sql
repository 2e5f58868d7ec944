-- Raw sales lines with the silver cleaning results beside the raw text.
SELECT CustomerId, PurchaseDate, Product, Price, src_file,
  CASE WHEN regexp_matches(cid, '^[0-9]+$') THEN TRY_CAST(cid AS BIGINT) END AS clean_client_id,
  CASE
    WHEN regexp_matches(pd, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(pd, '%Y/%m/%d') AS DATE)
    WHEN regexp_matches(pd, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(pd, '%Y-%m-%d') AS DATE)
    WHEN regexp_matches(pd, '^[0-9]{4}-[A-Za-z]{3}-[0-9]{1,2}$') THEN CAST(try_strptime(pd, '%Y-%b-%d') AS DATE)
  END AS clean_date,
  CASE WHEN regexp_matches(pr, '^[0-9]+$') THEN TRY_CAST(pr AS BIGINT) END AS clean_price
FROM (SELECT *, regexp_replace(CustomerId, '^\s+|\s+$', '', 'g') AS cid,
             regexp_replace(PurchaseDate, '^\s+|\s+$', '', 'g') AS pd,
             regexp_replace(regexp_replace(Price, '[^0-9 ]', '', 'g'), '^ +| +$', '', 'g') AS pr
      FROM raw_sales) x
