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
), toks AS (
  SELECT DISTINCT t AS token FROM (SELECT w1 AS t FROM records UNION ALL SELECT w2 FROM records UNION ALL SELECT w3 FROM records)
), cats AS (
  SELECT token, [
    CASE WHEN contains(token, ',') THEN 'comma' END,
    CASE WHEN token = '~' THEN 'tilde' END,
    CASE WHEN token = '' THEN 'empty' END,
    CASE WHEN regexp_matches(token, '[\p{Cc}\p{Cf}]') THEN 'format_or_control' END,
    CASE WHEN regexp_matches(token, '\p{Mn}') THEN 'combining_mark' END,
    CASE WHEN nfc_normalize(token) <> token THEN 'not_nfc' END,
    CASE WHEN regexp_matches(token, '[\x{10000}-\x{10FFFF}]') THEN 'above_bmp' END,
    CASE WHEN length(token) > 64 THEN 'long' END,
    CASE WHEN regexp_matches(token, '[A-Z]') THEN 'latin_upper' END] AS c
  FROM toks
), tc AS (SELECT token, unnest(c) AS category FROM cats
), names AS (SELECT unnest(['comma','tilde','empty','format_or_control','combining_mark','not_nfc','above_bmp','long','latin_upper']) AS category
), rec AS (SELECT row_number() OVER () AS id, w1, w2, w3 FROM records
), rc AS (
  SELECT DISTINCT r.id, tc.category FROM rec r JOIN tc ON tc.token IN (r.w1, r.w2, r.w3) WHERE tc.category IS NOT NULL
)
SELECT n.category,
       CAST((SELECT count(*) FROM tc WHERE tc.category = n.category) AS BIGINT) AS distinct_tokens,
       CAST((SELECT count(*) FROM rc WHERE rc.category = n.category) AS BIGINT) AS records
FROM names n
