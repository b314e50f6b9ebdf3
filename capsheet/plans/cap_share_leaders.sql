-- uses: score_contracts
SELECT year, CAST(rank AS INTEGER) AS rank, player_id, salary, cap_share, contract_value_rating FROM (
  SELECT *, salary / salary_cap AS cap_share,
         row_number() OVER (PARTITION BY year ORDER BY salary / salary_cap DESC, player_id) AS rank
  FROM score_contracts
) WHERE rank <= 5
