"""Batch jobs on topics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.functions.text import escape_line_breaks
from rillworks.jobs.base import BatchJob
from rillworks.operators import keyed, logs, messages
from rillworks.plans.lineage import checkpoint_with_count
from rillworks.sources import filesystem
from rillworks.sources.lines import write_lines
from rillworks.sources.parquet import read_table, write_table
from rillworks.sources.topics import RANGE_SCHEMA, Topic


@dataclass(frozen=True, kw_only=True)
class ExportRanges(BatchJob):
    """Export record values that contain `term` to text files, limited to the offset ranges in the `ranges` table.

    Line breaks and backslashes are escaped, so each record produces exactly one line per matching range.
    """

    source: Topic
    ranges: str
    output: str
    term: str = "job-sm"

    def run(self, spark: SparkSession) -> DataFrame:
        filesystem.raise_if_exists(spark, self.output)
        offset_ranges = read_table(spark, self.ranges, RANGE_SCHEMA)
        matching_df = messages.filter_contains(
            self.source.read_covering(spark, offset_ranges), self.term
        )
        export_df, n_records = checkpoint_with_count(
            logs.join_offset_ranges(matching_df, offset_ranges)
        )
        write_lines(export_df, escape_line_breaks(F.col("rec_value")), self.output)
        self.echo(f"Exported {n_records} records with {self.term}")
        return export_df


@dataclass(frozen=True, kw_only=True)
class CompactTopic(BatchJob):
    """Write a compacted copy of a topic, keeping the latest record per key and partition at its original offset.

    The source is never modified and the output is committed atomically, so an interruption corrupts neither.
    """

    source: Topic
    output: str

    def run(self, spark: SparkSession) -> DataFrame:
        compacted_df = keyed.compact_log(self.source.read(spark))
        return write_table(
            compacted_df.sortWithinPartitions("rec_partition", "rec_offset"),
            self.output,
        )


@dataclass(frozen=True, kw_only=True)
class WriteHistory(BatchJob):
    """Write a history table of each key's values and the offset range in which each value was valid."""

    source: Topic
    output: str

    def run(self, spark: SparkSession) -> DataFrame:
        filesystem.raise_if_exists(spark, self.output)
        return write_table(
            keyed.build_value_history(self.source.read(spark)), self.output
        )
