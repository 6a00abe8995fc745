"""Audits of the bundle history."""
