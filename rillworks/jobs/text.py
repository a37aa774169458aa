"""Batch jobs on text files. `files` is anything that `sources.lines.read_lines` accepts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.functions.text import format_tuple
from rillworks.jobs.base import BatchJob
from rillworks.operators import estimates, terms, words
from rillworks.plans.lineage import checkpoint
from rillworks.session import overridden
from rillworks.sources import filesystem
from rillworks.sources.lines import read_lines, write_lines
from rillworks.sources.parquet import write_table


@dataclass(frozen=True, kw_only=True)
class CountMatchingLines(BatchJob):
    """Count the lines that contain each of `terms`, and print the counts on one line."""

    files: str
    terms: tuple[str, ...] = ("dog", "good")

    def run(self, spark: SparkSession) -> DataFrame:
        counts = checkpoint(
            terms.count_matching_lines(read_lines(spark, self.files), self.terms)
        )
        self.echo(
            "Lines "
            + ", lines ".join(
                f"with {term}: {count}" for term, count in counts.collect()
            )
        )
        return counts


@dataclass(frozen=True, kw_only=True)
class WordCount(BatchJob):
    """Count space-separated words, and write one `(word,count)` line per word to the `output` directory."""

    files: str
    output: str

    def run(self, spark: SparkSession) -> DataFrame:
        filesystem.raise_if_exists(spark, self.output)
        counts = checkpoint(words.word_count(read_lines(spark, self.files)))
        counts = counts.withColumn(
            "out_line", format_tuple(F.col("word"), F.col("occurrences"))
        )
        write_lines(counts, F.col("out_line"), self.output)
        return counts


@dataclass(frozen=True, kw_only=True)
class EstimateShare(BatchJob):
    """Estimate the proportion of lines that contain `term` by sampling a `fraction` of the lines."""

    files: str
    term: str = "good"
    fraction: float = 0.1
    seed: int = 42

    def run(self, spark: SparkSession) -> DataFrame:
        lines = read_lines(spark, self.files)
        has_term = F.col("line_text").contains(self.term)
        share_df = checkpoint(
            estimates.estimate_share(
                lines, has_term, ["file_name", "line_no"], self.fraction, self.seed
            )
        )
        result = share_df.first()
        self.echo(
            f"Share of lines with {self.term}: {result.estimate} (standard error {result.std_error})"
        )
        return share_df.withColumnRenamed("total_rows", "total_lines")


@dataclass(frozen=True, kw_only=True)
class BuildWordIndex(BatchJob):
    """Write a paged inverted index from words to lines, partitioned by word hash bucket and sorted by word."""

    files: str
    output: str

    def run(self, spark: SparkSession) -> DataFrame:
        pages = words.build_inverted_index(read_lines(spark, self.files)).withColumn(
            "bucket", words.index_bucket()
        )
        sorted_pages = pages.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "word"
        )
        # The rows that make up the pages are already sorted, so sort aggregation avoids building a hash table.
        with overridden(spark, {"spark.sql.execution.replaceHashWithSortAgg": "true"}):
            return write_table(sorted_pages, self.output, partition_by=["bucket"])


@dataclass(frozen=True, kw_only=True)
class EstimateVocabularySizes(BatchJob):
    """Write a mergeable sketch of each file's words to `output`, and estimate vocabulary sizes from the sketches."""

    files: str
    output: str

    def run(self, spark: SparkSession) -> DataFrame:
        # By default a task falls back to sort-based aggregation after 128 files. Each sketch takes at most 16 KB.
        with overridden(
            spark, {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 8192}
        ):
            sketches = write_table(
                estimates.build_vocabulary_sketches(read_lines(spark, self.files)),
                self.output,
            )
        return estimates.vocabulary_sizes(sketches)
