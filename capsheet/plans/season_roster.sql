-- Distinct regular-season (year, id, name) numbered by name in code-point order, then id.
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY player_name COLLATE "C", player_id COLLATE "C") AS INTEGER) AS position,
       player_id, player_name
FROM (SELECT DISTINCT year, player_id, player_name FROM per_game_stats WHERE phase = 'reg_season')
