"""Readers and writers for input tables, block exports, chain nodes and the stored datasets."""
