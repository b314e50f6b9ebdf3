-- Rows and players of every table of the service.
SELECT 'salary' AS schema_name, year || '_player_salaries' AS table_name, count(*) AS rows_stored, count(DISTINCT player_id) AS players FROM player_salaries GROUP BY year
UNION ALL SELECT 'per_game_stats', year || '_' || phase || '_stats', count(*), count(DISTINCT player_id) FROM per_game_stats GROUP BY year, phase
UNION ALL SELECT 'advanced_stats', year || '_' || phase || '_stats', count(*), count(DISTINCT player_id) FROM advanced_stats GROUP BY year, phase
UNION ALL SELECT 'salary', 'salary_caps', count(*), NULL FROM salary_caps
UNION ALL SELECT 'salary', 'league_wins_teams', count(*), NULL FROM league_totals
