"""Readers and writers for input tables, CSV files, exports and incremental batch tables."""
