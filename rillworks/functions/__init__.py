"""Column expressions that use only Spark built-in functions and work on batch and streaming DataFrames."""
