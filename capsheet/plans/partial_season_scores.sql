-- uses: score_contracts
WITH a AS (
  SELECT *, coalesce(regexp_matches(team, '^([0-9]TM|TOT)$'), false) AS summary FROM advanced_stats WHERE phase = 'reg_season'
  QUALIFY row_number() OVER (PARTITION BY year, player_id, row_ord) = 1
), g AS (
  SELECT year, player_id, CASE WHEN bool_or(summary) THEN first(win_shares ORDER BY summary DESC, row_ord)
         ELSE round(sum(win_shares) FILTER (WHERE NOT isnan(win_shares)), 1) END AS ws
  FROM a GROUP BY year, player_id HAVING count(*) > 1 AND NOT first(summary ORDER BY row_ord)
), i AS (
  SELECT s.*, g.ws, CAST(printf('%.2f', CASE WHEN g.ws > 0 AND NOT isnan(g.ws) THEN s.salary / g.ws ELSE 0 END / s.win_share_price) AS DOUBLE) AS idx
  FROM score_contracts s JOIN g ON g.year = s.year AND g.player_id = s.player_id
)
SELECT year, player_id, win_shares, overpay_index, contract_value_rating, ws AS season_win_shares, idx AS season_overpay_index,
       CASE WHEN idx = 0 THEN 0.0 WHEN idx <= 1 THEN 5.0 ELSE CAST(printf('%.2f', greatest(0.0, 5.0 * (1.0 - (idx - 1.0) / 9.0))) AS DOUBLE) END AS season_rating
FROM i
