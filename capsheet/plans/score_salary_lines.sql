-- uses: score_contracts
-- Each distinct salary line priced like the one that counts.
WITH l AS (
  SELECT DISTINCT row_ord, year, player_id, regexp_replace(translate(salary, '$,', ''), '^\s+|\s+$', '', 'g') AS text FROM player_salaries
), a AS (
  SELECT row_ord, l.year, l.player_id, row_ord = min(row_ord) OVER (PARTITION BY l.year, l.player_id) AS counted, s.win_shares, s.win_share_price,
         CASE WHEN regexp_full_match(text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(text AS DOUBLE) ELSE 0 END AS salary_amount
  FROM l JOIN score_contracts s ON l.year = s.year AND l.player_id = s.player_id
), c AS (
  SELECT *, CASE WHEN win_shares > 0 AND NOT isnan(win_shares) THEN salary_amount / win_shares ELSE 0 END AS salary_per_win_share FROM a
), i AS (SELECT *, CAST(printf('%.2f', salary_per_win_share / win_share_price) AS DOUBLE) AS overpay_index FROM c)
SELECT row_ord, year, player_id, salary_amount, counted, salary_per_win_share, overpay_index,
       CASE WHEN overpay_index = 0 THEN 0 WHEN overpay_index <= 1 THEN 5
            ELSE CAST(printf('%.2f', greatest(0, 5 * (1 - (overpay_index - 1) / 9))) AS DOUBLE) END AS contract_value_rating,
       CASE WHEN overpay_index <> 0 THEN (1 / overpay_index) * salary_amount ELSE 0 END AS salary_adjusted
FROM i
