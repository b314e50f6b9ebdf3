-- uses: score_contracts, normalize_seasons, score_requests
-- Refused requests whose tidied season and player id name a scored contract.
SELECT r.request_id, r.season, r.player_id, r.reason, n.year AS repaired_year, s.player_id AS repaired_player_id, s.overpay_index, s.contract_value_rating
FROM score_requests r JOIN normalize_seasons n ON r.season = n.season
JOIN score_contracts s ON s.year = n.year AND s.player_id = lower(regexp_replace(r.player_id, '^\s+|\s+$', '', 'g'))
WHERE r.reason IN ('bad_season', 'not_scored')
