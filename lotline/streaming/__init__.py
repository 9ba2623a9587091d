"""Structured Streaming jobs that update published tables as files arrive in a feed directory.

Every job is a `start_...` function that takes a `Feed` and directories, and returns the running query.
None uses a watermark, because corrections must be applied however late they arrive. Spark may replay
a micro-batch after a failure, so every job is idempotent.
"""
