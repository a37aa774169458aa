"""Plain Parquet tables, read with an explicit schema and never overwritten."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rillworks.sources import filesystem


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table atomically and return it, read back from storage."""
    spark = df.sparkSession
    with filesystem.new_output(spark, path) as staging_dir:
        df.write.partitionBy(*partition_by).parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files as they arrive in a folder, or stream a single file once."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_file(spark, path):
        # The file source accepts only folders and glob patterns, so convert the file name to a glob.
        folder, file_name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{file_name}}}")
    return reader.load(path)
