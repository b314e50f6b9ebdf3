-- uses: normalize_seasons
WITH d AS (
  SELECT DISTINCT request_id, received_at, client_key, season FROM request_log WHERE route = '/get_players'
)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', received_at) AS DATE)) AS DATE) AS month, n.year,
       count(*) AS requests, count(DISTINCT client_key) AS clients
FROM d LEFT JOIN normalize_seasons n ON n.season = d.season
GROUP BY 1, 2
