-- Distinct players per team-season, summary labels excluded.
SELECT year, team, count(DISTINCT player_id) AS players, list_sort(list(DISTINCT player_id)) AS player_ids
FROM per_game_stats
WHERE phase = 'reg_season' AND NOT regexp_matches(team, '^([0-9]TM|TOT)$')
GROUP BY year, team
