"""Queries on the distribution of block times."""
