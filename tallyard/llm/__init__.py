"""LLM corpus preparation: scanning, filtering, deduplication, mixing and sharding.

The rest of the library does not depend on this package.
"""
