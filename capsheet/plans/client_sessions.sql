-- Sessions per caller split by gaps of more than thirty minutes.
WITH d AS (SELECT DISTINCT request_id, client_key, received_at, route FROM request_log),
g AS (
  SELECT *, CASE WHEN lag(received_at) OVER (PARTITION BY client_key ORDER BY received_at) IS NULL
                   OR received_at - lag(received_at) OVER (PARTITION BY client_key ORDER BY received_at) > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM d
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY client_key ORDER BY received_at, request_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT client_key, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE route = '/analyze') AS analyze_requests
FROM s GROUP BY client_key, sid
