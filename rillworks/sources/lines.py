"""Read and write text lines, represented as `file_name, line_no, line_text`.

A path refers to text files (a file, folder or glob pattern). A path ending in `.parquet` refers to a
table into which such files have already been loaded.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillworks.sources import filesystem
from rillworks.sources.parquet import read_table, stream_files

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their file name and 1-based line number.

    Large files are still read in parallel: each block's first line number comes from the cumulative
    line count of the preceding blocks. Spark optimizes away this extra pass when `line_no` is unused.
    """
    if _is_parquet_path(path):
        return read_table(spark, path, LINE_SCHEMA)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line_text"),
    )
    cumulative_line_count = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("n_lines"), F.max("row_id").alias("last_id"))
        .select(
            "file_name",
            "block",
            (cumulative_line_count - F.col("last_id")).alias("shift"),
        )
    )
    return lines.join(block_offsets, ["file_name", "block"], "left").select(
        "file_name", (F.col("row_id") + F.col("shift")).alias("line_no"), "line_text"
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read incoming files as a stream of `line_text`."""
    if _is_parquet_path(path):
        return stream_files(spark, path, "parquet", "line_text string", files_per_batch)
    return stream_files(spark, path, "text", "value string", files_per_batch).toDF(
        "line_text"
    )


def write_lines(df: DataFrame, line_expr: Column, path: str) -> None:
    """Write one line per row to a new folder of text files, failing if the folder already exists."""
    with filesystem.new_output(df.sparkSession, path) as staging_dir:
        df.select(line_expr).write.text(staging_dir)
