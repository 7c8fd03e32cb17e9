"""Structured Streaming versions of the loads and reports.

Each job resumes from its checkpoint and is idempotent when a batch is replayed after a restart. None
uses a watermark, because the warehouse must include late-arriving rows regardless of the delay.
"""
