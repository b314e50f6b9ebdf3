-- uses: score_contracts
SELECT year, team, count(*) AS players,
       CAST(sum(CAST(salary AS DECIMAL(38, 6))) AS DOUBLE) AS total_salary,
       CAST(sum(CAST(CASE WHEN win_shares IS NULL OR isnan(win_shares) THEN 0 ELSE win_shares END AS DECIMAL(38, 6))) AS DOUBLE) AS total_win_shares,
       avg(contract_value_rating) AS mean_rating,
       CAST(sum(CAST(salary AS DECIMAL(38, 6))) AS DOUBLE) / max(salary_cap) AS cap_share
FROM score_contracts GROUP BY year, team
