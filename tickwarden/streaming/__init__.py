"""Structured Streaming jobs. Each takes its source, its sinks and a ``StreamRun``."""
