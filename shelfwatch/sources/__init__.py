"""Readers and writers for input tables, delivered files, state CSVs and stored tables."""
