-- Regular-season per-game rows of player-seasons asked for with a well-formed season.
WITH k AS (
  SELECT DISTINCT TRY_CAST(substr(season, 1, 4) AS INTEGER) + 1 AS year, player_id FROM request_log
  WHERE route = '/analyze' AND regexp_matches(season, '^[0-9]{4}-[0-9]{2}$')
    AND TRY_CAST(substr(season, 6, 2) AS INTEGER) = (TRY_CAST(substr(season, 1, 4) AS INTEGER) + 1) % 100
)
SELECT p.* FROM per_game_stats p WHERE p.phase = 'reg_season'
  AND EXISTS (SELECT 1 FROM k WHERE k.year = p.year AND k.player_id = p.player_id)
