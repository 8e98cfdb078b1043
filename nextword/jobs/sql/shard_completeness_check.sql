WITH seen AS (
  SELECT shard_id, count(DISTINCT key) AS records, count(*) AS rows FROM ngram_lines GROUP BY shard_id
)
SELECT coalesce(m.shard_id, s.shard_id) AS shard_id, m.declared_records,
       CAST(coalesce(s.records, 0) AS BIGINT) AS records,
       CAST(coalesce(s.rows - s.records, 0) AS BIGINT) AS redelivered,
       CASE WHEN m.shard_id IS NOT NULL AND s.shard_id IS NULL THEN 'missing'
            WHEN m.shard_id IS NULL THEN 'unknown'
            WHEN m.declared_records IS NULL THEN 'undeclared'
            WHEN m.declared_records <> s.records THEN 'mismatch'
            ELSE 'ok' END AS status
FROM corpus_shards m FULL OUTER JOIN seen s ON m.shard_id = s.shard_id
