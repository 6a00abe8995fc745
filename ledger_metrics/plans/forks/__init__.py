"""Confirmations and forks in the feed of announced chain heads."""
