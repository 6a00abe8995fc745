"""Batch jobs that write to a ``Store``. Each is safe to rerun or restart after a crash."""
