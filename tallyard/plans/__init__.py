"""Analytics pipelines, with one package per domain.

Each module has up to three layers: DataFrame transformations, reports that take
``(spark, data_dir)`` and apply them to the standard tables, and ``run_*`` jobs that read the given
paths and publish their outputs. The ``.sql`` files are reference implementations of the reports,
used by the tests.
"""
