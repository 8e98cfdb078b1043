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
  SELECT w1, w2, w3, CAST(sum(occurrences) AS BIGINT) AS n3 FROM records GROUP BY w1, w2, w3 HAVING sum(occurrences) > 0
),
pairs AS (
  SELECT w2, w3, count(*) AS a FROM counts GROUP BY w2, w3
), middle AS (
  SELECT w2, sum(a) AS places, count(*) AS followers FROM pairs GROUP BY w2
), last AS (
  SELECT w3, count(*) AS b FROM pairs GROUP BY w3
), contexts AS (
  SELECT w1, w2, sum(n3) AS c2, count(*) AS f FROM counts GROUP BY w1, w2
), d3 AS (
  SELECT coalesce(count(*) FILTER (n3 = 1) / nullif(count(*) FILTER (n3 = 1) + 2 * count(*) FILTER (n3 = 2), 0), 0) AS d3 FROM counts
), d2 AS (
  SELECT coalesce(count(*) FILTER (a = 1) / nullif(count(*) FILTER (a = 1) + 2 * count(*) FILTER (a = 2), 0), 0) AS d2, count(*) AS total FROM pairs
)
SELECT w1, w2, w3, (n3 - d3) / c2 + d3 * f / c2 * ((a - d2) / places + d2 * followers / places * b / total) AS prob
FROM counts JOIN pairs USING (w2, w3) JOIN middle USING (w2) JOIN last USING (w3) JOIN contexts USING (w1, w2), d3, d2
