"""Queries that replay a full input table through each streaming job."""
