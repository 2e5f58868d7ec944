-- Pages read before the stop of each day that did not fail.
-- uses: latest_api_responses, api_day_outcomes
SELECT r.source_id, r.sale_date, r.page, r.body,
       CASE WHEN json_valid(r.body) AND json_type(r.body) = 'ARRAY' THEN json_array_length(r.body) ELSE 0 END AS records
FROM latest_api_responses r JOIN api_day_outcomes o USING (source_id, sale_date)
WHERE r.page < o.stop_page AND coalesce(o.stop_status IN (200, 404), true)
