WITH reqs AS (SELECT DISTINCT ON (request_id) * FROM prediction_requests ORDER BY request_id)
SELECT request_id, session_id, client_ts, received_at,
       CAST(epoch_us(received_at) - epoch_us(client_ts) AS BIGINT) AS lag_us
FROM reqs WHERE client_ts IS NOT NULL
  AND (epoch_us(received_at) - epoch_us(client_ts) > 3600000000 OR epoch_us(received_at) - epoch_us(client_ts) < 0)
