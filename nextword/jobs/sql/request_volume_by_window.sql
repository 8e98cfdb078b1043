WITH reqs AS (SELECT DISTINCT ON (request_id) * FROM prediction_requests ORDER BY request_id)
SELECT time_bucket(INTERVAL '10 minutes', client_ts) AS window_start,
       time_bucket(INTERVAL '10 minutes', client_ts) + INTERVAL '10 minutes' AS window_end,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM reqs WHERE client_ts IS NOT NULL GROUP BY 1, 2
