-- Career lines: collapsed per-game row plus the first advanced row of the same key.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY year, phase, player_id ORDER BY row_ord) AS rn,
            row_number() OVER (PARTITION BY year, phase, player_id ORDER BY row_ord DESC) AS rn_last,
            count(*) OVER (PARTITION BY year, phase, player_id) AS n
  FROM per_game_stats
), pg AS (
  SELECT f.*, CASE WHEN f.n >= 2 AND regexp_matches(f.team, '^[0-9]TM$') THEN l.team ELSE f.team END AS team_c
  FROM (SELECT * FROM r WHERE rn = 1) f
  JOIN (SELECT year, phase, player_id, team FROM r WHERE rn_last = 1) l USING (year, phase, player_id)
), adv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY year, phase, player_id ORDER BY row_ord) AS rn
                 FROM advanced_stats) WHERE rn = 1
)
SELECT pg.player_id, pg.year, pg.phase, pg.age, pg.team_c AS team, pg.games, pg.minutes, pg.points, pg.assists,
       pg.rebounds, pg.blocks, pg.steals, pg.fg_pct, pg.fg3_pct,
       a.per, a.ts_pct, a.trb_pct, a.ast_pct, a.win_shares, a.bpm, a.vorp
FROM pg LEFT JOIN adv a ON a.year = pg.year AND a.phase = pg.phase AND a.player_id = pg.player_id
