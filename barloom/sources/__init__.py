"""Readers and writers for input tables, day files, CSV files and tables persisted by jobs."""
