-- Each UTC day's ten most requested players.
WITH d AS (
  SELECT DISTINCT request_id, received_at, player_id FROM request_log
  WHERE route = '/analyze' AND player_id IS NOT NULL AND player_id <> ''
), c AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, player_id, count(*) AS requests FROM d GROUP BY 1, 2
)
SELECT day, CAST(rank AS INTEGER) AS rank, player_id, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, player_id COLLATE "C") AS rank FROM c
) WHERE rank <= 10
