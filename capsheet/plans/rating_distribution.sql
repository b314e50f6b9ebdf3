-- uses: score_contracts
WITH s AS (
  SELECT year, CAST(trunc(contract_value_rating * 2) AS INTEGER) AS rating_out_of_ten, count(*) AS contracts
  FROM score_contracts GROUP BY 1, 2
)
SELECT year, rating_out_of_ten, contracts, contracts / sum(contracts) OVER (PARTITION BY year) AS share FROM s
