"""Ready-to-run jobs over a folder of input tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables ``ngram_lines``, ``corpus_shards``, ``prediction_requests``,
``suggestion_feedback`` and ``documents``, and returns a DataFrame. Jobs that
write tables (step folders, exports, streams) write under a fresh folder in
the shared folder named by ``spark.checkpoint.dir`` and return what they wrote,
read back.
"""
