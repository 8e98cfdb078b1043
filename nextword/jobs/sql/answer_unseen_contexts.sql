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
reqs AS (
  SELECT DISTINCT ON (request_id) * FROM prediction_requests ORDER BY request_id
), req_tokens AS (
  SELECT request_id, session_id, client_ts, received_at, coalesce(k, 5) AS k,
         CASE WHEN typed IS NULL THEN NULL
              WHEN regexp_replace(typed, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') = '' THEN []
              ELSE regexp_split_to_array(regexp_replace(typed, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[ \t\n\x0B\f\r]+') END AS t
  FROM reqs
),
unseen AS (
  SELECT request_id, k, t[len(t)] AS last_word FROM req_tokens r
  WHERE len(t) >= 1
    AND NOT (len(t) >= 2 AND EXISTS (SELECT 1 FROM counts c WHERE c.w1 = r.t[len(r.t) - 1] AND c.w2 = r.t[len(r.t)]))
),
last_words AS (
  SELECT w3, sum(n3) / NULLIF((SELECT 3 * sum(n3) FROM counts), 0) AS unigram FROM counts GROUP BY w3
),
middle_words AS (
  SELECT w2, sum(n3) AS c1 FROM counts GROUP BY w2
),
pairs AS (
  SELECT w2, w3, sum(n3) AS n2, (ln(sum(n3) + 1) + 1) / (ln(sum(n3) + 1) + 2) AS k2 FROM counts GROUP BY w2, w3
),
candidates AS (
  SELECT w2 AS last_word, w3, k2 * (n2 / NULLIF(c1, 0)) + (1 - k2) * unigram AS score
  FROM pairs JOIN middle_words USING (w2) JOIN last_words USING (w3)
),
by_pair AS (
  SELECT *, row_number() OVER (PARTITION BY last_word ORDER BY score DESC NULLS LAST, w3) AS rank FROM candidates
),
by_word AS (
  SELECT w3, unigram AS score, row_number() OVER (ORDER BY unigram DESC NULLS LAST, w3) AS rank FROM last_words
)
SELECT request_id, last_word, 2 AS level, CAST(rank AS BIGINT) AS rank, w3, CAST(score AS DOUBLE) AS score
FROM unseen JOIN by_pair USING (last_word) WHERE rank <= k
UNION ALL
SELECT request_id, last_word, 1, CAST(rank AS BIGINT), w3, CAST(score AS DOUBLE)
FROM unseen JOIN by_word ON rank <= k WHERE last_word NOT IN (SELECT w2 FROM middle_words)
