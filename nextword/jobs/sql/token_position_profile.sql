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
), pos AS (
  SELECT w1 AS token, occurrences AS a, 0 AS b, 0 AS c FROM records
  UNION ALL SELECT w2, 0, occurrences, 0 FROM records
  UNION ALL SELECT w3, 0, 0, occurrences FROM records
)
SELECT token, CAST(sum(a) AS BIGINT) AS first_count, CAST(sum(b) AS BIGINT) AS middle_count,
       CAST(sum(c) AS BIGINT) AS last_count
FROM pos GROUP BY token
