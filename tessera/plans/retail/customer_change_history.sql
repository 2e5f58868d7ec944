-- uses: dated_customer_rows
WITH dumps AS (
  SELECT dump_date, row_number() OVER (ORDER BY dump_date) AS idx
  FROM (SELECT DISTINCT dump_date FROM dated_customer_rows) d),
rows AS (
  SELECT DISTINCT r.client_id, r.first_name, r.last_name, r.email, r.registration_date, r.state, r.dump_date
  FROM dated_customer_rows r WHERE r.client_id IS NOT NULL),
snap AS (
  SELECT client_id, dump_date,
         list_sort(list(struct_pack(first_name := first_name, last_name := last_name, email := email,
                                    registration_date := registration_date, state := state))) AS snapshot
  FROM rows GROUP BY client_id, dump_date),
seq AS (
  SELECT s.*, d.idx,
         lag(d.idx) OVER (PARTITION BY client_id ORDER BY d.idx) AS prev_idx,
         lag(s.snapshot) OVER (PARTITION BY client_id ORDER BY d.idx) AS prev_snapshot
  FROM snap s JOIN dumps d USING (dump_date)),
starts AS (
  SELECT *, CASE WHEN prev_idx IS NULL OR prev_idx <> idx - 1 OR prev_snapshot <> snapshot THEN 1 ELSE 0 END AS new_version
  FROM seq),
numbered AS (
  SELECT *, sum(new_version) OVER (PARTITION BY client_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS version FROM starts),
versions AS (
  SELECT client_id, version, min(dump_date) AS valid_from, max(idx) AS last_idx, any_value(snapshot) AS snapshot
  FROM numbered GROUP BY client_id, version)
SELECT v.client_id, r.first_name, r.last_name, r.email, r.registration_date, r.state,
       v.valid_from, d.dump_date AS valid_to, d.dump_date IS NULL AS is_current
FROM versions v
CROSS JOIN LATERAL (SELECT unnest(v.snapshot, recursive := true)) r
LEFT JOIN dumps d ON d.idx = v.last_idx + 1
