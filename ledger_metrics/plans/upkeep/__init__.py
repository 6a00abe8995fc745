"""Validation, compaction and repair of the stored datasets."""
