-- Per source table, year, phase and player: the first row, with the last row's team when
-- the group has two or more rows and the first team is one digit followed by TM.
WITH src AS (
  SELECT 'per_game_stats' AS source, year, phase, player_id, row_ord, player_name, age, team FROM per_game_stats
  UNION ALL
  SELECT 'advanced_stats', year, phase, player_id, row_ord, player_name, age, team FROM advanced_stats
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source, year, phase, player_id ORDER BY row_ord) AS rn,
            row_number() OVER (PARTITION BY source, year, phase, player_id ORDER BY row_ord DESC) AS rn_last,
            count(*) OVER (PARTITION BY source, year, phase, player_id) AS n
  FROM src
)
SELECT f.source, f.year, f.phase, f.player_id, f.row_ord, f.player_name, f.age,
       CASE WHEN f.n >= 2 AND regexp_matches(f.team, '^[0-9]TM$') THEN l.team ELSE f.team END AS team,
       f.team AS original_team
FROM (SELECT * FROM r WHERE rn = 1) f
JOIN (SELECT source, year, phase, player_id, team FROM r WHERE rn_last = 1) l USING (source, year, phase, player_id)
