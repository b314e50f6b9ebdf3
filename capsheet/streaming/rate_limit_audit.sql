-- Callers' UTC minutes with more than ten server requests, and the eleventh request.
WITH d AS (
  SELECT DISTINCT request_id, received_at, client_key FROM request_log WHERE route IN ('/analyze', '/get_players')
), m AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(received_at) / 60000000) * 60000000 AS BIGINT)) AS minute_start,
         row_number() OVER (PARTITION BY client_key, make_timestamp(CAST(floor(epoch_us(received_at) / 60000000) * 60000000 AS BIGINT))
                            ORDER BY received_at, request_id) AS pos,
         count(*) OVER (PARTITION BY client_key, make_timestamp(CAST(floor(epoch_us(received_at) / 60000000) * 60000000 AS BIGINT))) AS requests
  FROM d
)
SELECT client_key, minute_start, requests, requests - 10 AS rejected, request_id AS first_rejected_id
FROM m WHERE requests > 10 AND pos = 11
