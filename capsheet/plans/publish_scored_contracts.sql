-- uses: score_contracts
SELECT * FROM score_contracts
