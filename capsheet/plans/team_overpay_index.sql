-- uses: score_contracts
WITH t AS (
  SELECT year, team,
         CAST(sum(CAST(salary AS DECIMAL(38, 6))) AS DOUBLE) AS team_salary,
         CAST(sum(CAST(CASE WHEN win_shares IS NULL OR isnan(win_shares) THEN 0 ELSE win_shares END AS DECIMAL(38, 6))) AS DOUBLE) AS team_win_shares
  FROM score_contracts GROUP BY year, team
), p AS (
  SELECT *, CASE WHEN team_salary > 0 AND team_win_shares > 0 THEN team_salary / team_win_shares END AS team_price FROM t
)
SELECT c.year, c.player_id, c.team, p.team_salary, p.team_win_shares, p.team_price,
       CASE WHEN p.team_price IS NOT NULL THEN CAST(printf('%.2f', c.salary_per_win_share / p.team_price) AS DOUBLE) END AS team_overpay_index
FROM score_contracts c JOIN p USING (year, team)
