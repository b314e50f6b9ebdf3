-- Players sharing most visits: sessions cut by more than thirty minutes of silence, joined with themselves.
WITH d AS (SELECT DISTINCT request_id, client_key, received_at, route, player_id FROM request_log),
g AS (
  SELECT *, CASE WHEN received_at - lag(received_at) OVER (PARTITION BY client_key ORDER BY received_at) <= INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS new_session
  FROM d
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY client_key ORDER BY received_at, request_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
), v AS (SELECT DISTINCT client_key, sid, player_id FROM s WHERE route = '/analyze' AND player_id <> ''),
p AS (
  SELECT a.player_id, b.player_id AS other_player_id, count(*) AS visits
  FROM v a JOIN v b ON a.client_key = b.client_key AND a.sid = b.sid AND a.player_id <> b.player_id GROUP BY ALL
)
SELECT player_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_player_id, visits FROM p
WINDOW w AS (PARTITION BY player_id ORDER BY visits DESC, other_player_id COLLATE "C")
QUALIFY rank <= 5
