"""Structured Streaming jobs: ingest request bodies, keep the report fresh.

Every job is a ``foreachBatch`` sink around the batch transforms, so batch
and streaming share one definition of the report. Each micro-batch writes
idempotently under its batch id (log segments, report versions), which makes
Spark's at-least-once ``foreachBatch`` behave exactly once, and a stream
stopped at any point resumes from its checkpoint.
"""
