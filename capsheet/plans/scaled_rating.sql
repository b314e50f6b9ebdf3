-- uses: score_contracts
SELECT year, player_id, contract_value_rating,
       CAST(CAST(trunc(contract_value_rating * 2) AS INTEGER) AS VARCHAR) || '/10' AS rating_scaled,
       CAST(trunc(contract_value_rating * 2) AS INTEGER) / 2.0 AS stars
FROM score_contracts
