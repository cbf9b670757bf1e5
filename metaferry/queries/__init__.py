"""Preconfigured queries that run each job and report against a directory of tables.

Each function takes ``(spark, data_dir)``, runs with the settings in ``presets``, and returns a
flat DataFrame with arrays serialized as strings. Jobs write to a new directory under
``spark.checkpoint.dir``. To set a date, scope or output directory, call the job or report directly
or use the CLI.

The ``sql`` directory contains equivalent SQL queries, which the tests use as a reference.
"""
