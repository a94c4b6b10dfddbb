"""Structured Streaming jobs.

Every stream is checkpointed and writes through ``foreachBatch``: each
micro-batch writes its own output under ``batch_id=N`` with overwrite, so a
batch replayed after a failure replaces rather than doubles its rows. Rollups
are kept as additive per-batch deltas merged on read, so late and
out-of-order events always count and no watermark can drop them.
"""
