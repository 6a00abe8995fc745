"""Comparisons of block production on the domain and consensus chains."""
