"""Structured Streaming jobs that update tables incrementally.

Late updates must never be dropped, so no job uses a watermark. Spark's checkpoint tracks completed
batches, and applying a batch is idempotent. Batch boundaries, arrival order and restarts therefore
do not change the result.
"""
