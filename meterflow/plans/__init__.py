"""Named queries: each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. A query ``name`` may
have a matching ``NAME_SQL`` constant, a DuckDB reference implementation written for clarity rather
than scale. The tests compare the two results.
"""
