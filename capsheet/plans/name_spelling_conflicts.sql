-- Player ids with two or more exact spellings across both statistics tables.
WITH n AS (
  SELECT player_id, player_name FROM per_game_stats UNION SELECT player_id, player_name FROM advanced_stats
)
SELECT player_id, CAST(count(*) AS INTEGER) AS n_spellings, list_sort(list(player_name)) AS spellings
FROM n GROUP BY player_id HAVING count(*) >= 2
