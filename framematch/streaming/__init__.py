"""Structured Streaming jobs.

Each ``start_...`` function takes a stream, its sinks and a checkpoint directory, and returns the
running query. Each ``stream_...`` function runs the same job on the tables in a data directory and
returns the final result. With ``drain`` it stops once all available input is processed; otherwise it
runs until stopped. Sinks deduplicate by row key or batch label, so replaying a batch after a restart
is idempotent.
"""
