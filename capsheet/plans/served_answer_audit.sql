-- uses: score_contracts, score_requests
SELECT q.request_id, q.reason, r.status,
       CASE WHEN r.status IS NULL THEN 'no_response' WHEN r.status = 429 THEN 'throttled'
            WHEN r.status = 200 THEN CASE WHEN q.reason IS NULL THEN 'right' ELSE 'wrongly_answered' END
            WHEN r.status = 302 THEN CASE WHEN q.reason IS NULL THEN 'wrongly_refused' ELSE 'right' END
            ELSE 'failed' END AS verdict
FROM score_requests q LEFT JOIN (SELECT request_id, min(status) AS status FROM response_log GROUP BY request_id) r ON r.request_id = q.request_id
