WITH fields AS (
  SELECT shard_id, key, value,
         regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
  FROM ngram_lines
), flagged AS (
  SELECT shard_id, key, NOT (value IS NOT NULL AND regexp_matches(value, '[^ \t\n\x0B\f\r]') AND len(f) >= 5
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[5] AS BIGINT) >= 0, false)) AS bad
  FROM fields
)
SELECT shard_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT key) AS BIGINT) AS distinct_records,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS malformed
FROM flagged GROUP BY shard_id
