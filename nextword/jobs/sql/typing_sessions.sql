WITH reqs AS (SELECT DISTINCT ON (request_id) * FROM prediction_requests ORDER BY request_id),
g AS (
  SELECT session_id, received_at,
         CASE WHEN lag(received_at) OVER (PARTITION BY session_id ORDER BY received_at) IS NULL
                OR received_at - lag(received_at) OVER (PARTITION BY session_id ORDER BY received_at) > INTERVAL '30 minutes'
              THEN 1 ELSE 0 END AS new
  FROM reqs
), b AS (
  SELECT *, sum(new) OVER (PARTITION BY session_id ORDER BY received_at ROWS UNBOUNDED PRECEDING) AS burst FROM g
)
SELECT session_id, min(received_at) AS burst_start, max(received_at) AS burst_end, CAST(count(*) AS BIGINT) AS requests
FROM b GROUP BY session_id, burst
