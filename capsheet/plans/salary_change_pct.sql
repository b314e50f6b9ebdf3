-- uses: score_contracts
WITH d AS (
  SELECT year, player_id, salary, salary_adjusted,
         (CAST(printf('%.2f', salary_adjusted) AS DOUBLE) - salary) / abs(salary) * 100 AS d
  FROM score_contracts
)
SELECT year, player_id, salary, salary_adjusted,
       CASE WHEN salary = 0 THEN '0%' ELSE (CASE WHEN d >= 0 THEN '+' ELSE '-' END) || printf('%.2f', abs(d)) || '%' END
         AS salary_adjusted_pct
FROM d
