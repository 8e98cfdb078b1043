WITH fields AS (
  SELECT shard_id, key, value,
         regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
  FROM ngram_lines
), reasons AS (
  SELECT shard_id, key, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN NOT regexp_matches(value, '[^ \t\n\x0B\f\r]') THEN 'empty'
    WHEN len(f) < 5 THEN 'too_few_fields'
    WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+') THEN 'count_not_integer'
    WHEN TRY_CAST(f[5] AS BIGINT) IS NULL THEN 'count_overflow'
    WHEN TRY_CAST(f[5] AS BIGINT) < 0 THEN 'negative_count' END AS reason
  FROM fields
)
SELECT shard_id, reason, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT key) AS BIGINT) AS distinct_records
FROM reasons WHERE reason IS NOT NULL GROUP BY shard_id, reason
