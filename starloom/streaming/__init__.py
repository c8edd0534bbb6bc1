"""Structured Streaming jobs: sales lines and CSV deliveries processed as they arrive.

Every stream keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off; sinks are either the exactly-once file sink or ``foreachBatch`` writes
that are idempotent per batch id.
"""
