-- Rows read, kept (distinct passing rows) and quarantined per source, year and phase.
WITH s AS (
  SELECT 'player_salaries' AS source, year, CAST(NULL AS VARCHAR) AS phase,
    CASE WHEN player_id IS NULL OR regexp_replace(player_id, '^\s+|\s+$', '', 'g') = '' THEN 'missing_player_id'
         WHEN year IS NULL OR year NOT BETWEEN 1985 AND 2025 THEN 'bad_year'
         WHEN row_ord IS NULL THEN 'missing_row_ord' END AS reason,
    md5(CAST(row(year, row_ord, player_id, salary) AS VARCHAR)) AS h
  FROM player_salaries
  UNION ALL
  SELECT 'per_game_stats', year, phase,
    CASE WHEN player_id IS NULL OR regexp_replace(player_id, '^\s+|\s+$', '', 'g') = '' THEN 'missing_player_id'
         WHEN year IS NULL OR year NOT BETWEEN 1985 AND 2025 THEN 'bad_year'
         WHEN row_ord IS NULL THEN 'missing_row_ord'
         WHEN phase IS NULL OR phase NOT IN ('reg_season', 'playoffs') THEN 'bad_phase' END,
    md5(CAST(row(year, phase, row_ord, player_id, player_name, age, team, games, minutes, points, assists, rebounds,
                 blocks, steals, fg_pct, fg3_pct) AS VARCHAR))
  FROM per_game_stats
  UNION ALL
  SELECT 'advanced_stats', year, phase,
    CASE WHEN player_id IS NULL OR regexp_replace(player_id, '^\s+|\s+$', '', 'g') = '' THEN 'missing_player_id'
         WHEN year IS NULL OR year NOT BETWEEN 1985 AND 2025 THEN 'bad_year'
         WHEN row_ord IS NULL THEN 'missing_row_ord'
         WHEN phase IS NULL OR phase NOT IN ('reg_season', 'playoffs') THEN 'bad_phase' END,
    md5(CAST(row(year, phase, row_ord, player_id, player_name, age, team, games, minutes_total, per, ts_pct, trb_pct,
                 ast_pct, win_shares, bpm, vorp) AS VARCHAR))
  FROM advanced_stats
)
SELECT source, year, phase, count(*) AS rows_read,
       count(DISTINCT h) FILTER (WHERE reason IS NULL) AS rows_kept,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rows_quarantined
FROM s GROUP BY source, year, phase
