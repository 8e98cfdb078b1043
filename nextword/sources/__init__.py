"""Readers and writers: raw records, SequenceFile shards, statistics text,
knowledge-base exports, documents, and step-folder bookkeeping."""
