"""Structured Streaming jobs: running counts, a continuously rescored
knowledge base, live serving and live monitors.

Jobs that keep tables use ``foreachBatch`` with writes keyed by the batch id:
a batch replayed after a restart finds its version already committed and
does nothing, so no record is lost or counted twice. Every stream keeps its
offsets in a checkpoint folder.
"""
