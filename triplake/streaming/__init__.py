"""Streaming queries that incrementally update tables as files arrive.

No query uses a watermark: trips can arrive months late or be dated decades in the future, and late
data must never be dropped. All writes are idempotent, so a stopped query resumes from its
checkpoint without losing or duplicating rows.
"""
