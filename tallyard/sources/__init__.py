"""Readers and writers for tables, delimited files, HTTP responses, databases and job outputs."""
