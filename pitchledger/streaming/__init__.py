"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive weeks late and must not be dropped, so no job sets a watermark. Instead, state is
bounded by the size of the result, such as one row per fixture. Each micro-batch writes only its
changes, versioned by batch id, so replaying a batch after a restart is idempotent.
"""
