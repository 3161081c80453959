"""Named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write data use a new directory under `spark.checkpoint.dir`, so they are safe to
rerun. To maintain tables in a custom location, use `skylag.jobs` or `skylag.streaming`.

Each `x_sql.py` module is a DuckDB SQL reference implementation of `x.py`; the tests compare the two.
"""
