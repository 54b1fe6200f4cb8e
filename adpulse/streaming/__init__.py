"""Structured Streaming jobs.

Stateful results go through :class:`adpulse.streaming.sinks.KeyedUpdateSink`:
update-mode micro-batches are written idempotently per batch id, and the
current table is the newest row per key.  Every sink has its own checkpoint,
so a restarted query resumes without lost or doubled output.
"""
