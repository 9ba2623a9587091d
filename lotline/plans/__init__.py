"""Batch jobs: each reads its inputs, composes operators and publishes its outputs."""
