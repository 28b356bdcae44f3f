"""Structured Streaming jobs: continuous ingest, upserts, deduplication and running counts.

Every job reads a landing folder (or table files) with ``readStream``, keeps its
progress in a checkpoint folder, and writes each micro-batch with
``foreachBatch`` to outputs keyed by the batch id, overwriting that batch's
slice.  A batch replayed after a restart therefore rewrites exactly what it
wrote before, which makes the outputs exactly-once.
"""
