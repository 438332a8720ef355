"""Structured Streaming jobs: the live bar feed and landing folders of delivered files.

Every job keeps its progress (source offsets and operator state) in a
checkpoint folder, so a restart resumes where the last committed micro-batch
ended.  Sinks are either Spark's file sink (exactly-once through its commit
log) or `foreachBatch` steps that are idempotent per batch: upserts and
replacements that give the same table when a batch is applied again.
"""
