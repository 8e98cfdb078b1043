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
), per AS (
  SELECT w2, CAST(count(*) AS BIGINT) AS trigrams, CAST(sum(n3) AS BIGINT) AS c1 FROM counts GROUP BY w2
)
SELECT w2, trigrams, trigrams / (SELECT count(*) FROM counts) AS share, c1,
       CAST(row_number() OVER (ORDER BY trigrams DESC, w2) AS BIGINT) AS rank
FROM per ORDER BY trigrams DESC, w2 LIMIT 20
