WITH fields AS (
  SELECT shard_id, key, value,
         regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
  FROM ngram_lines
), records AS (
  SELECT shard_id, key, f[1] AS w1, f[2] AS w2, f[3] AS w3,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS year,
         TRY_CAST(f[5] AS BIGINT) AS occurrences
  FROM fields
  WHERE value IS NOT NULL AND regexp_matches(value, '[^ 	

]') AND len(f) >= 5
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) >= 0
),
counts AS (
  SELECT w1, w2, w3, CAST(sum(occurrences) AS BIGINT) AS n3 FROM records GROUP BY w1, w2, w3
),
stats AS (
  SELECT w1, w2, w3,
         CAST(sum(n3) OVER (PARTITION BY w3) AS BIGINT) AS n1,
         CAST(sum(n3) OVER (PARTITION BY w2, w3) AS BIGINT) AS n2,
         n3,
         CAST(3 * sum(n3) OVER () AS BIGINT) AS c0,
         CAST(sum(n3) OVER (PARTITION BY w2) AS BIGINT) AS c1,
         CAST(sum(n3) OVER (PARTITION BY w1, w2) AS BIGINT) AS c2
  FROM counts
),
weights AS (
  SELECT *, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2 FROM stats
), kb AS (
  SELECT w1, w2, w3, n3, c2,
         k3 * (n3 / NULLIF(c2, 0)) + (1 - k3) * k2 * (n2 / NULLIF(c1, 0))
           + (1 - k3) * (1 - k2) * (n1 / NULLIF(c0, 0)) AS prob
  FROM weights
),
reqs AS (
  SELECT DISTINCT ON (request_id) * FROM prediction_requests ORDER BY request_id
), req_tokens AS (
  SELECT request_id, session_id, client_ts, received_at, coalesce(k, 5) AS k,
         CASE WHEN typed IS NULL THEN NULL
              WHEN regexp_replace(typed, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') = '' THEN []
              ELSE regexp_split_to_array(regexp_replace(typed, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[ \t\n\x0B\f\r]+') END AS t
  FROM reqs
), req_ctx AS (
  SELECT request_id, session_id, client_ts, received_at, k,
         CASE WHEN len(t) >= 2 THEN t[len(t) - 1] END AS w1,
         CASE WHEN len(t) >= 2 THEN t[len(t)] END AS w2
  FROM req_tokens
), events AS (
  SELECT f.feedback_id, CAST(f.event_ts AS DATE) AS day, r.w1, r.w2, f.next_word
  FROM suggestion_feedback f JOIN req_ctx r USING (request_id)
  WHERE f.next_word IS NOT NULL AND r.w1 IS NOT NULL
), typed AS (
  SELECT *, unnest(range(0, length(next_word) + 1)) AS n FROM events
), better AS (
  -- The typed word among the next words that start with its first n characters, and those before it
  SELECT t.feedback_id, t.n, count(*) AS place
  FROM typed t
  JOIN kb own ON own.w1 = t.w1 AND own.w2 = t.w2 AND own.w3 = t.next_word
  JOIN kb k ON k.w1 = t.w1 AND k.w2 = t.w2 AND substring(k.w3, 1, t.n) = substring(t.next_word, 1, t.n)
  WHERE coalesce(k.prob, -1) > coalesce(own.prob, -1) OR (k.prob IS NOT DISTINCT FROM own.prob AND k.w3 <= own.w3)
  GROUP BY t.feedback_id, t.n
), first AS (
  SELECT feedback_id, min(n) AS n FROM better WHERE place <= 5 GROUP BY feedback_id
)
SELECT day, count(*) AS events, CAST(sum(length(next_word)) AS BIGINT) AS characters,
       CAST(sum(coalesce(n, length(next_word))) AS BIGINT) AS needed,
       1 - sum(coalesce(n, length(next_word))) / NULLIF(sum(length(next_word)), 0) AS saved
FROM events LEFT JOIN first USING (feedback_id) GROUP BY day
