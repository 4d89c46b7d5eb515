"""Structured Streaming jobs that update their results incrementally as new files arrive.

A job processes all available files, checkpoints its progress under ``output`` and returns the
stored result. A rerun resumes from the checkpoint. If ``every`` is set (e.g. ``5 minutes``), the
job instead polls for new files at that trigger interval until stopped, and keeps its state loaded.
"""
