-- Rows whose arrival time is before the running maximum of earlier-written rows minus ten minutes.
WITH w AS (
  SELECT request_id, received_at, logged_at,
    max(received_at) OVER (ORDER BY logged_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
      - INTERVAL 10 MINUTE AS watermark
  FROM request_log
)
SELECT DISTINCT request_id, received_at, logged_at, watermark,
  (epoch_us(logged_at) - epoch_us(received_at)) / 1e6 AS delay_seconds
FROM w WHERE received_at < watermark
