-- Candidates in salaries or regular-season statistics that cannot be scored, with the
-- first failing check.
WITH cand AS (
  SELECT year, player_id FROM player_salaries
  UNION SELECT year, player_id FROM per_game_stats WHERE phase = 'reg_season'
  UNION SELECT year, player_id FROM advanced_stats WHERE phase = 'reg_season'
), caps AS (
  SELECT season,
    CASE WHEN regexp_matches(regexp_replace(replace(replace(salary_cap, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(replace(replace(salary_cap, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
         ELSE 0.0 END AS salary_cap
  FROM (SELECT *, row_number() OVER (PARTITION BY season ORDER BY row_ord) AS rn FROM salary_caps) WHERE rn = 1
), checked AS (
  SELECT c.year, c.player_id,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM player_salaries s WHERE s.year = c.year AND s.player_id = c.player_id) THEN 'no_salary'
      WHEN NOT EXISTS (SELECT 1 FROM per_game_stats s WHERE s.year = c.year AND s.player_id = c.player_id AND s.phase = 'reg_season') THEN 'no_per_game'
      WHEN NOT EXISTS (SELECT 1 FROM advanced_stats s WHERE s.year = c.year AND s.player_id = c.player_id AND s.phase = 'reg_season') THEN 'no_advanced'
      WHEN NOT EXISTS (SELECT 1 FROM caps k WHERE k.season = printf('%d-%02d', c.year - 1, c.year % 100)) THEN 'no_cap'
      WHEN NOT EXISTS (SELECT 1 FROM league_totals l WHERE l.year = c.year) THEN 'no_league'
      WHEN EXISTS (SELECT 1 FROM league_totals l WHERE l.year = c.year AND (l.total_teams = 0 OR l.total_wins = 0))
        OR EXISTS (SELECT 1 FROM caps k WHERE k.season = printf('%d-%02d', c.year - 1, c.year % 100) AND k.salary_cap = 0)
        THEN 'zero_league'
    END AS reason
  FROM cand c
)
SELECT year, player_id, reason FROM checked WHERE reason IS NOT NULL
