SELECT shard_id, key, value FROM ngram_lines
