-- uses: score_requests
WITH d AS (SELECT request_id, any_value(received_at) AS received_at FROM request_log GROUP BY request_id)
SELECT CAST(timezone('UTC', d.received_at) AS DATE) AS day, count(*) AS requests,
  count(*) FILTER (WHERE reason IS NULL) AS scored,
  count(*) FILTER (WHERE reason = 'missing_key') AS missing_key,
  count(*) FILTER (WHERE reason = 'bad_season') AS bad_season,
  count(*) FILTER (WHERE reason = 'not_scored') AS not_scored
FROM score_requests s JOIN d USING (request_id) GROUP BY 1
