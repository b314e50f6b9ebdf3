-- uses: score_contracts
WITH d AS (
  SELECT DISTINCT request_id, season, player_id FROM request_log WHERE route = '/analyze'
), k AS (
  SELECT *,
    season IS NULL OR season = '' OR player_id IS NULL OR player_id = '' AS missing,
    CASE WHEN regexp_matches(season, '^[0-9]{4}-[0-9]{2}$')
          AND TRY_CAST(substr(season, 6, 2) AS INTEGER) = (TRY_CAST(substr(season, 1, 4) AS INTEGER) + 1) % 100
         THEN TRY_CAST(substr(season, 1, 4) AS INTEGER) + 1 END AS y
  FROM d
), j AS (
  SELECT k.*, s.overpay_index, s.contract_value_rating, s.player_id IS NOT NULL AS found
  FROM k LEFT JOIN score_contracts s ON s.year = k.y AND s.player_id = k.player_id
), r AS (
  SELECT *, CASE WHEN missing THEN 'missing_key' WHEN y IS NULL THEN 'bad_season' WHEN NOT found THEN 'not_scored' END AS reason FROM j
)
SELECT request_id, season, player_id, y AS year,
       CASE WHEN reason IS NULL THEN overpay_index END AS overpay_index,
       CASE WHEN reason IS NULL THEN contract_value_rating END AS contract_value_rating, reason
FROM r
