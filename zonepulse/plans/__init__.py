"""Named queries over a dataset directory, each a function of ``(spark, data_dir)``.

A query that wraps a job runs it in a new scratch directory and returns the persisted output.
Each query module has a ``*_sql`` counterpart with the equivalent DuckDB SQL, used by the tests.
"""
