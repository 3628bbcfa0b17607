"""Structured Streaming jobs that update tables incrementally as files arrive.

No job uses a watermark, so late rows are never dropped. All writes are idempotent,
so a job can be stopped at any point and restarted without losing or duplicating data.
"""
