"""Reusable, table-agnostic DataFrame transformations."""
