"""Multi-step jobs that write their tables: the resumable three-step build,
ingest, incremental refresh, per-corpus models and version comparison."""
