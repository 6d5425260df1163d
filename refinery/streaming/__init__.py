"""Structured Streaming versions of the ingest and bronze-to-silver jobs.

Every stream writes through a checkpointed sink: the file sink's commit log (or a
batch-id keyed idempotent write in ``foreachBatch``) makes output exactly-once
across restarts, and the source offsets in the checkpoint make sure no input file
is read twice or skipped.
"""
