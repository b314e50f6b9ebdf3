-- uses: score_contracts
WITH s AS (SELECT year, avg(salary) AS mean, stddev_pop(salary) AS sd FROM score_contracts GROUP BY year)
SELECT c.year, c.player_id, c.salary, (c.salary - s.mean) / s.sd AS z, c.overpay_index
FROM score_contracts c JOIN s USING (year)
WHERE s.sd > 0 AND c.salary > s.mean + 3 * s.sd
