"""Structured Streaming jobs: bronze and landing records processed as they arrive.

Every query keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (the output of batch N replaces any earlier attempt of
batch N), so a stop at any point followed by a restart neither loses nor
double-counts rows.
"""
