-- Walk each day's pages upward: the stop is the first missing page, non-200 page or empty array.
-- uses: latest_api_responses
WITH seq AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, sale_date ORDER BY page) AS rn,
         status <> 200 OR (json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = 0) AS stopper
  FROM latest_api_responses WHERE page >= 1),
per_day AS (
  SELECT source_id, sale_date,
         min(rn) FILTER (WHERE page <> rn) AS gap_at,
         min(page) FILTER (WHERE page = rn AND stopper) AS stopper_at,
         max(rn) + 1 AS after_last
  FROM seq GROUP BY source_id, sale_date)
SELECT d.source_id, d.sale_date,
       least(coalesce(gap_at, after_last), coalesce(stopper_at, after_last)) AS stop_page,
       CASE WHEN stopper_at IS NOT NULL AND stopper_at < coalesce(gap_at, after_last) THEN s.status END AS stop_status
FROM per_day d
LEFT JOIN latest_api_responses s ON s.source_id = d.source_id AND s.sale_date = d.sale_date AND s.page = d.stopper_at
