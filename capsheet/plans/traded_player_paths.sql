-- Player-seasons with two or more distinct rows: first summary label and the other teams in order.
WITH d AS (SELECT DISTINCT year, player_id, row_ord, team FROM per_game_stats WHERE phase = 'reg_season'),
g AS (
  SELECT year, player_id, count(*) AS n,
    arg_min(team, row_ord) FILTER (WHERE regexp_matches(team, '^([0-9]TM|TOT)$')) AS summary_label,
    coalesce(string_agg(team, '>' ORDER BY row_ord) FILTER (WHERE NOT regexp_matches(team, '^([0-9]TM|TOT)$')), '') AS team_path,
    count(*) FILTER (WHERE NOT regexp_matches(team, '^([0-9]TM|TOT)$')) AS n_teams
  FROM d GROUP BY year, player_id
)
SELECT year, player_id, summary_label, team_path, CAST(n_teams AS INTEGER) AS n_teams FROM g WHERE n >= 2
