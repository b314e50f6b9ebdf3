-- uses: score_contracts
SELECT year, CAST(rank AS INTEGER) AS rank, player_id, team, salary, overpay_index, contract_value_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY overpay_index, player_id) AS rank
  FROM score_contracts WHERE overpay_index > 0
) WHERE rank <= 10
