"""Named queries over a folder of tables, each a function of `(spark, data_dir)`.

A query that wraps a job executes it: a streaming job processes all available input, and its checkpoint
and outputs go to a new folder under `spark.checkpoint.dir`. The `*_SQL` constant next to a query holds
the equivalent DuckDB SQL, and the tests compare the two results.
"""
