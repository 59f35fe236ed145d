"""Predefined jobs and reports over a data directory, each a function of ``(spark, data_dir)``.

Jobs that write take an ``output_dir`` for their warehouse, which defaults to a new directory under
the session's checkpoint directory. The ``sql`` directory contains independent DuckDB SQL reference
implementations of many queries, which the tests compare against.
"""

# Run timestamp used when the caller does not provide one.
DEFAULT_RUN_TS = "2026-01-01_03-00-00"
