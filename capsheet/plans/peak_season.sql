-- Each player's regular season with the most win shares, earliest on ties.
WITH s AS (
  SELECT year, player_id, win_shares FROM (
    SELECT *, row_number() OVER (PARTITION BY year, player_id ORDER BY row_ord) AS rn
    FROM advanced_stats WHERE phase = 'reg_season') WHERE rn = 1
), ok AS (SELECT * FROM s WHERE win_shares IS NOT NULL AND NOT isnan(win_shares)),
r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY win_shares DESC, year) AS rn,
             count(*) OVER (PARTITION BY player_id) AS seasons FROM ok)
SELECT player_id, year AS peak_year, win_shares AS peak_win_shares, seasons FROM r WHERE rn = 1
