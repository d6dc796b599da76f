"""Structured Streaming jobs: running counts, live top terms, ingestion and windowed counts.

Every job reads a folder of Parquet files as a stream, keeps its state and
progress in a checkpoint folder, and writes through ``foreachBatch`` in a way
that is idempotent per batch id, so a retried or replayed batch leaves the
same output. ``run_available`` processes whatever is in the source and stops.
"""
