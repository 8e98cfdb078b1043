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
yearly AS (
  SELECT w1, w2, w3, year, sum(occurrences) AS n FROM records WHERE year IS NOT NULL AND occurrences > 0 GROUP BY w1, w2, w3, year
), years AS (
  SELECT year, sum(n) AS total, row_number() OVER (ORDER BY year) - 1 AS i, count(*) OVER () AS years FROM yearly GROUP BY year
), shares AS (
  SELECT w1, w2, w3, y.year, i, years - i AS j, coalesce(n / total, 0) AS share
  FROM (SELECT DISTINCT w1, w2, w3 FROM yearly) t CROSS JOIN years y LEFT JOIN yearly USING (w1, w2, w3, year)
), means AS (
  SELECT w1, w2, w3, year, i, j,
         coalesce(sum(share) OVER (past ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / nullif(i, 0) AS before,
         sum(share) OVER (past ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) / j AS after
  FROM shares WINDOW past AS (PARTITION BY w1, w2, w3 ORDER BY year)
), changes AS (
  SELECT *, i * j / (i + j) * (after - before) ** 2 AS change FROM means WHERE i > 0
)
SELECT w1, w2, w3, CAST(arg_min(year, year) AS INTEGER) AS change_year, arg_min(before, year) AS before, arg_min(after, year) AS after
FROM (SELECT *, max(change) OVER (PARTITION BY w1, w2, w3) AS largest FROM changes)
WHERE change >= largest * (1 - 1e-9) GROUP BY w1, w2, w3
