"""End-to-end queries over a folder of input tables, each called as ``query(spark, folder)``.

Queries that write output use a new folder under ``spark.checkpoint.dir`` and never modify their
input, so they also serve as dry runs of the jobs. Each module has a matching ``*_sql.py`` with
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
