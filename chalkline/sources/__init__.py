"""Readers and writers for input tables, landed files, the odds feed and published job outputs."""
