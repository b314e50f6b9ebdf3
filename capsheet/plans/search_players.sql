-- Regular-season roster rows whose name contains 'an' ignoring case, first match marked.
WITH r AS (SELECT DISTINCT year, player_id, player_name FROM per_game_stats WHERE phase = 'reg_season')
SELECT year, player_id, player_name,
  substr(player_name, 1, strpos(lower(player_name), 'an') - 1) || '<strong>' ||
  substr(player_name, strpos(lower(player_name), 'an'), 2) || '</strong>' ||
  substr(player_name, strpos(lower(player_name), 'an') + 2) AS highlighted
FROM r WHERE strpos(lower(player_name), 'an') > 0
