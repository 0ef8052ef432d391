"""Structured Streaming jobs whose sinks survive replays and restarts.

Both jobs are replay-safe.  The snapshot stream folds each batch into the
months it carries with an idempotent rule; the daily-usage stream
writes each batch's partial aggregates to ``<target>/v=<batch id>``.  A
replayed batch therefore rewrites the same data, and a restart from the
stream checkpoint neither loses nor duplicates rows.
"""
