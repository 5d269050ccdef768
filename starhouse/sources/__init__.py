"""Readers and writers: typed feeds, raw JSON lines, CSV, JSON lines and JDBC."""
