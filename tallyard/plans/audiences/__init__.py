"""Audience rules, membership, reach, taxonomy and maintenance."""
