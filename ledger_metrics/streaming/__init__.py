"""Structured Streaming jobs. Each writes to a ``Store`` and resumes from its checkpoint there."""
