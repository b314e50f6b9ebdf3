-- Each request once; copies are identical rows.
SELECT DISTINCT * FROM request_log
