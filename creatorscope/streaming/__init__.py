"""Structured Streaming ingest and keyed upsert tables.

Streams read the stored tables as file streams; each micro-batch is merged
into a table through ``foreachBatch``. Progress lives in the stream's
checkpoint, and every write is idempotent per batch id, so a stream stopped
at any point and restarted neither loses nor repeats rows.
"""
