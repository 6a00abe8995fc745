"""Reports on the operators that were flagged offline."""
