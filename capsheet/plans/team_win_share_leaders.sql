-- uses: score_contracts
SELECT year, team, player_id, win_shares, salary, overpay_index, contract_value_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY year, team ORDER BY win_shares DESC, player_id) AS rn
  FROM score_contracts WHERE win_shares IS NOT NULL AND NOT isnan(win_shares)
) WHERE rn = 1
