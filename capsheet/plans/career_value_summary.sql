-- uses: score_contracts
WITH b AS (
  SELECT player_id, year AS best_year FROM (
    SELECT player_id, year, row_number() OVER (PARTITION BY player_id ORDER BY contract_value_rating DESC, year) AS rn
    FROM score_contracts) WHERE rn = 1
)
SELECT player_id, count(*) AS seasons, min(year) AS first_year, max(year) AS last_year,
       CAST(sum(CAST(salary AS DECIMAL(38, 6))) AS DOUBLE) AS total_salary,
       CAST(sum(CAST(CASE WHEN win_shares IS NULL OR isnan(win_shares) THEN 0 ELSE win_shares END AS DECIMAL(38, 6))) AS DOUBLE) AS total_win_shares,
       avg(contract_value_rating) AS mean_rating, any_value(b.best_year) AS best_year
FROM score_contracts JOIN b USING (player_id) GROUP BY player_id
