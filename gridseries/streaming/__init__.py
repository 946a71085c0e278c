"""Structured Streaming jobs that incrementally update stored tables.

Feed corrections can arrive months late, so no watermark is safe. Instead of keeping all history
in executor state, each micro-batch is reduced and merged into only the affected time partitions
of a :class:`~gridseries.sources.stored_table.StoredTable`. Commits record the batch ID, so
results do not depend on arrival order, batch boundaries or restarts.

Each job processes the available input and returns its table. Rerun it with the same output
directory to ingest new files, or set an ``interval`` to keep it running.
"""
