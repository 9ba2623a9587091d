"""Entry points for every job and report, each taking a Spark session and an input directory.

Queries use the default rules and fixed run timestamps, so their results are deterministic. Output tables
are written to scratch storage; call `lotline.plans` or `lotline.streaming` directly to persist them.
"""
