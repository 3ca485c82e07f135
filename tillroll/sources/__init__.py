"""Readers and writers: export tables, CSV drop files and stored tables."""
