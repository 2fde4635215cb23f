"""Structured Streaming versions of the batch jobs.

Late data is never dropped, so there are no watermarks. Unbounded state is kept in stored tables instead of
Spark's state store. Every job is idempotent when Spark replays an interrupted micro-batch, and its result
does not depend on batch boundaries or arrival order.
"""
