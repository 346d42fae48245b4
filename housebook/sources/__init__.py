"""Data sources and sinks: files, stored tables and databases."""
