"""Declared schemas, table readers, feed-line parsing and loading of delivered feed files."""
