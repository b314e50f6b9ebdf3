-- Each lookup with the caller's latest strictly earlier search.
WITH l AS (SELECT DISTINCT request_id, client_key, received_at, player_id FROM request_log WHERE route = '/analyze'),
q AS (
  SELECT client_key, received_at, max(request_id) AS search_id, max_by(query_text, request_id) AS query_text
  FROM request_log WHERE route = 'autocomplete' AND query_text <> '' GROUP BY ALL
), n AS (SELECT DISTINCT player_id, lower(player_name) AS name FROM per_game_stats WHERE phase = 'reg_season'),
f AS (
  SELECT l.*, q.search_id, q.query_text, (epoch_us(l.received_at) - epoch_us(q.received_at)) / 1e6 AS seconds_since
  FROM l ASOF LEFT JOIN q ON l.client_key = q.client_key AND l.received_at > q.received_at
)
SELECT request_id, player_id, search_id, query_text, seconds_since,
       CASE WHEN search_id IS NOT NULL THEN EXISTS (SELECT 1 FROM n WHERE n.player_id = f.player_id AND contains(n.name, lower(f.query_text))) END AS led_to_lookup
FROM f
