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
ranked AS (
  SELECT w1, w2, w3, prob,
         CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY prob DESC NULLS LAST, w3) AS BIGINT) AS rank
  FROM kb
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
),
best AS (
  SELECT w1, w2, w3, prob FROM ranked WHERE rank = 1
),
t1 AS (
  SELECT q.request_id, q.w2 AS a, b.w3 AS b, [b.w3] AS completion, b.prob AS score
  FROM req_ctx q JOIN best b ON q.w1 = b.w1 AND q.w2 = b.w2
),
t2 AS (
  SELECT t.request_id, CASE WHEN b.w3 IS NULL THEN t.a ELSE t.b END AS a, coalesce(b.w3, t.b) AS b,
         CASE WHEN b.w3 IS NULL THEN t.completion ELSE list_append(t.completion, b.w3) END AS completion,
         CASE WHEN b.w3 IS NULL THEN t.score ELSE t.score * b.prob END AS score
  FROM t1 t LEFT JOIN best b ON t.a = b.w1 AND t.b = b.w2
),
t3 AS (
  SELECT t.request_id, CASE WHEN b.w3 IS NULL THEN t.a ELSE t.b END AS a, coalesce(b.w3, t.b) AS b,
         CASE WHEN b.w3 IS NULL THEN t.completion ELSE list_append(t.completion, b.w3) END AS completion,
         CASE WHEN b.w3 IS NULL THEN t.score ELSE t.score * b.prob END AS score
  FROM t2 t LEFT JOIN best b ON t.a = b.w1 AND t.b = b.w2
),
t4 AS (
  SELECT t.request_id, CASE WHEN b.w3 IS NULL THEN t.a ELSE t.b END AS a, coalesce(b.w3, t.b) AS b,
         CASE WHEN b.w3 IS NULL THEN t.completion ELSE list_append(t.completion, b.w3) END AS completion,
         CASE WHEN b.w3 IS NULL THEN t.score ELSE t.score * b.prob END AS score
  FROM t3 t LEFT JOIN best b ON t.a = b.w1 AND t.b = b.w2
),
t5 AS (
  SELECT t.request_id, CASE WHEN b.w3 IS NULL THEN t.a ELSE t.b END AS a, coalesce(b.w3, t.b) AS b,
         CASE WHEN b.w3 IS NULL THEN t.completion ELSE list_append(t.completion, b.w3) END AS completion,
         CASE WHEN b.w3 IS NULL THEN t.score ELSE t.score * b.prob END AS score
  FROM t4 t LEFT JOIN best b ON t.a = b.w1 AND t.b = b.w2
)
SELECT request_id, completion, CAST(len(completion) AS BIGINT) AS words, score FROM t5
