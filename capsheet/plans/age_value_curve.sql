-- uses: score_contracts
SELECT age, count(*) AS contracts, avg(contract_value_rating) AS mean_rating,
       avg(overpay_index) FILTER (WHERE overpay_index > 0) AS mean_index,
       count(*) FILTER (WHERE overpay_index > 1) / count(*) AS overpaid_share
FROM score_contracts WHERE age IS NOT NULL GROUP BY age
