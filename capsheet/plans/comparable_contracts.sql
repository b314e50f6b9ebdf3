-- uses: score_contracts
-- All pairs within a season, ranked; states the result, not the method.
SELECT year, player_id, CAST(rank AS INTEGER) AS rank, other_player_id, index_gap FROM (
  SELECT a.year, a.player_id, b.player_id AS other_player_id, abs(b.overpay_index - a.overpay_index) AS index_gap,
         row_number() OVER (PARTITION BY a.year, a.player_id
                            ORDER BY abs(b.overpay_index - a.overpay_index), abs(b.salary - a.salary), b.player_id) AS rank
  FROM score_contracts a JOIN score_contracts b ON a.year = b.year AND a.player_id <> b.player_id
) WHERE rank <= 5
