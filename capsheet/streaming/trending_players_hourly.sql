-- The three most requested players in each UTC hour of arrival time.
WITH d AS (
  SELECT DISTINCT request_id, received_at, player_id FROM request_log
  WHERE route = '/analyze' AND player_id IS NOT NULL AND player_id <> ''
), c AS (
  SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 3600000000) * 3600000000 AS BIGINT)) AS window_start,
         player_id, count(*) AS requests
  FROM d GROUP BY 1, 2
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, player_id, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, player_id) AS rank FROM c
) WHERE rank <= 3
