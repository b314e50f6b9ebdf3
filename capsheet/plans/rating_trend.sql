-- uses: score_contracts
SELECT * FROM (
  SELECT player_id, year, lag(year) OVER w AS prev_year,
         contract_value_rating - lag(contract_value_rating) OVER w AS rating_change,
         overpay_index - lag(overpay_index) OVER w AS index_change
  FROM score_contracts WINDOW w AS (PARTITION BY player_id ORDER BY year)
) WHERE prev_year IS NOT NULL
