-- Distinct requests and callers per route in ten-minute windows of arrival time (UTC).
WITH d AS (SELECT DISTINCT request_id, received_at, client_key, route FROM request_log)
SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 600000000) * 600000000 AS BIGINT)) AS window_start, route,
       count(*) AS requests, count(DISTINCT client_key) AS clients
FROM d GROUP BY 1, 2
