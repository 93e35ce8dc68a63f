"""Structured Streaming jobs that incrementally update tables as event files arrive.

No job uses a watermark: events can arrive many days late and must still update the result. The tables
therefore match a batch computation over the same events, regardless of arrival order or micro-batch boundaries.
"""
