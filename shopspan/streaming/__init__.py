"""Structured Streaming jobs that incrementally update tables as new files arrive.

Arbitrarily late data is accepted, so no job uses a watermark. Per-key state is held in Spark's
state store, and results are upserted by version into keyed tables. Each micro-batch reads the table
snapshots preceding its batch ID and writes under that ID, so replaying it after a restart is
idempotent.
"""
