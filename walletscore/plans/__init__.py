"""Named analyses over a directory of the lender's tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. None modifies ``data_dir``:
outputs, including copies of the model registry, are written to a new directory under the shared
checkpoint directory. The ``*_sql`` modules define equivalent DuckDB reference queries for tests.
"""
