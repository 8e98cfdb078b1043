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
), n AS (
  SELECT (SELECT count(*) FROM records) AS r, (SELECT count(*) FROM counts) AS t,
         (SELECT count(*) FROM counts) + (SELECT count(*) FROM (SELECT DISTINCT w1, w2 FROM counts))
           + (SELECT count(*) FROM (SELECT DISTINCT w2 FROM counts)) AS k1,
         (SELECT count(*) FROM counts) + (SELECT count(*) FROM (SELECT DISTINCT w2, w3 FROM counts))
           + (SELECT count(*) FROM (SELECT DISTINCT w3 FROM counts)) AS k2
)
SELECT 1 AS step, r::BIGINT AS input_rows, (3 * r)::BIGINT AS expanded_rows, k1::BIGINT AS distinct_keys, t::BIGINT AS output_rows FROM n
UNION ALL SELECT 2, t::BIGINT, (3 * t)::BIGINT, k2::BIGINT, t::BIGINT FROM n
UNION ALL SELECT 3, t::BIGINT, t::BIGINT, t::BIGINT, t::BIGINT FROM n
