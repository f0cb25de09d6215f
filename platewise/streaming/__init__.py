"""Structured Streaming versions of ingestion: files land, micro-batches load them.

Every stream reads a landing folder with Spark's file source, so progress
(which files were processed) lives in the query's checkpoint. Each
micro-batch is handed to ``foreachBatch`` and written with dynamic partition
overwrites keyed by the batch's own ingest dates (or by batch id), so a
micro-batch replayed after a failure rewrites exactly what it wrote before:
restarts neither lose nor double count rows.
"""
