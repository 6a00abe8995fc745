"""Backfills and extraction from decoded blocks."""
