"""Structured Streaming jobs that incrementally update stored tables.

Each job keeps its state in Spark's state store and, after every micro-batch, writes current values for only
the affected keys. Writes are idempotent: a batch replayed after a restart is either skipped or produces no
changes, so no change is recorded twice. No watermarks are used, so late data is never dropped.

Every job takes a streaming DataFrame and returns the started query. The query stops after processing the
available input, unless a trigger `interval` such as "5 minutes" keeps it running.
"""
