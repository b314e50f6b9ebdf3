-- uses: score_requests
SELECT * FROM score_requests
