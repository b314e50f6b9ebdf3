-- uses: score_contracts, unscorable_contracts
WITH k AS (
  SELECT year, player_id, NULL AS reason FROM score_contracts
  UNION ALL SELECT year, player_id, reason FROM unscorable_contracts
)
SELECT year, count(*) AS candidates, count(*) FILTER (WHERE reason IS NULL) AS scored,
  count(*) FILTER (WHERE reason = 'no_salary') AS no_salary,
  count(*) FILTER (WHERE reason = 'no_per_game') AS no_per_game,
  count(*) FILTER (WHERE reason = 'no_advanced') AS no_advanced,
  count(*) FILTER (WHERE reason IN ('no_cap', 'no_league', 'zero_league')) AS no_league_data
FROM k GROUP BY year
