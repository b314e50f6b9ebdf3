-- uses: score_contracts
WITH f AS (
  SELECT year, player_id, phase, minutes_total,
         CASE WHEN minutes_total > 0 AND NOT isnan(win_shares) THEN win_shares * 48 / minutes_total END AS per_48
  FROM advanced_stats
  QUALIFY row_number() OVER (PARTITION BY year, player_id, phase ORDER BY row_ord) = 1
)
SELECT p.year, p.player_id, p.minutes_total AS playoff_minutes, r.per_48 AS reg_season_per_48, p.per_48 AS playoffs_per_48,
       p.per_48 - r.per_48 AS change, s.overpay_index, s.contract_value_rating
FROM f p JOIN f r ON r.year = p.year AND r.player_id = p.player_id AND r.phase = 'reg_season'
LEFT JOIN score_contracts s ON s.year = p.year AND s.player_id = p.player_id
WHERE p.phase = 'playoffs'
