"""Named queries. Each takes a SparkSession and the input data directory and returns a DataFrame.

Queries that write data use a new workspace under `spark.checkpoint.dir`. Each query module has a
companion `_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
