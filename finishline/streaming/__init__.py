"""Incremental ingestion with Structured Streaming.

Each stream reads landed rows with a fixed schema and loads every
micro-batch with ``foreachBatch`` against the warehouse the earlier batches
left. A micro-batch writes only into partitions named after its own batch
id and commits last, so re-running a batch after a failure replaces its own
output; rows already judged in an earlier batch (a replay) are skipped, and
identity never expires, so no watermark is used.
"""
