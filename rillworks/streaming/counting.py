"""Jobs that count the words or tokens of a message stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.functions.encoding import bytes_to_long, long_to_bytes
from rillworks.functions.text import split_tokens, words
from rillworks.operators import windows
from rillworks.operators.estimates import prune_to_heavy_hitters
from rillworks.operators.messages import tokenize
from rillworks.plans.pruning import TimeSpans
from rillworks.sources.batch_folder import Batch, BatchFolder
from rillworks.sources.keyed_table import KeyedTable, merge_by_sum
from rillworks.sources.lines import read_lines
from rillworks.streaming.forwarding import PublishingJob
from rillworks.streaming.job import RunningJob, TopicJob


@dataclass(frozen=True, kw_only=True)
class IntervalTokenCounts(TopicJob):
    """Count comma-separated tokens per tumbling event-time window, and preview ten counts per batch.

    Each batch's counts are added to `table`, so the query is stateless and never drops late records.
    """

    table: str
    interval_seconds: int = 2
    delimiter: str = ","

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.records(spark).select("rec_value", "rec_time")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        counts = windows.interval_token_counts(
            batch_df, self.interval_seconds, self.delimiter
        )
        self.preview(
            self._table.upsert(counts, batch).select("token", "occurrences"), batch
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    @property
    def _table(self) -> KeyedTable:
        schema = "interval_start timestamp, token string, occurrences bigint"
        return KeyedTable(self.table, schema, ["interval_start", "token"], merge_by_sum)


@dataclass(frozen=True, kw_only=True)
class RunningWordCount(PublishingJob):
    """Maintain a cumulative count per word, and publish each update as an 8-byte value keyed by the word.

    If `table` is set, the counts are also stored there, along with the record count used by `status`.
    """

    delimiter: str = " "
    lower_case: bool = True
    table: str | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        tokens = split_tokens(
            F.lower("rec_value") if self.lower_case else F.col("rec_value"),
            self.delimiter,
        )
        # Add one null word per record, so the record count is checkpointed with the word counts.
        word_col = F.explode(F.array_append(tokens, F.lit(None))).alias("word")
        return (
            self.records(spark)
            .select(word_col)
            .groupBy("word")
            .agg(F.count("*").alias("occurrences"))
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        counts = self._table.upsert(batch_df, batch) if self.table else batch_df
        updates = counts.filter("word IS NOT NULL").select(
            "word", long_to_bytes(F.col("occurrences"))
        )
        self.target.publish(updates.toDF("rec_key", "rec_value"), batch)

    def result(self, spark: SparkSession) -> DataFrame:
        """Return the latest count for each word in the output topic as `word, occurrences, payload`."""
        updates = self.target.read(spark, rec_value="binary")
        latest = updates.groupBy(F.col("rec_key").alias("word")).agg(
            F.max_by("rec_value", "rec_offset").alias("payload")
        )
        return latest.select(
            "word", bytes_to_long(F.col("payload")).alias("occurrences"), "payload"
        )

    def status(self, spark: SparkSession) -> DataFrame | None:
        """Return `records_read` and `result_rows` (the distinct word count), or None if `table` is not set."""
        if self.table is None:
            return None
        record_count = F.coalesce(
            F.max(F.when(F.col("word").isNull(), F.col("occurrences"))), F.lit(0)
        )
        return self._table.read(spark).agg(
            record_count.alias("records_read"), F.count("word").alias("result_rows")
        )

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.table, "word string, occurrences bigint", ["word"])


@dataclass(frozen=True, kw_only=True)
class BackfilledWordCount(TopicJob):
    """Backfill `table` with lowercased word counts from the text files in `files`, then add the stream's counts."""

    files: str
    table: str

    def start(self, spark: SparkSession, drain: bool = False) -> RunningJob:
        if self._table.version(spark) == 0:
            counts = self._count(read_lines(spark, self.files), "line_text")
            backfill_counts = counts.selectExpr(
                "word", "count AS from_files", "0L AS from_stream"
            )
            self._table.upsert(backfill_counts, Batch("backfill", 0))
        return super().start(spark, drain)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.records(spark).select("rec_value")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        counts = self._count(batch_df, "rec_value")
        self._table.upsert(
            counts.selectExpr("word", "0L AS from_files", "count AS from_stream"), batch
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark).withColumn(
            "occurrences", F.col("from_files") + F.col("from_stream")
        )

    @staticmethod
    def _count(df: DataFrame, text_col: str) -> DataFrame:
        return (
            tokenize(df, F.lower(text_col))
            .groupBy(F.col("token").alias("word"))
            .count()
        )

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.table,
            "word string, from_files bigint, from_stream bigint",
            ["word"],
            merge_by_sum,
        )


@dataclass(frozen=True, kw_only=True)
class TrendingWords(TopicJob):
    """Track the top `k` words by count increase for each minute. Late records update the minutes they affect.

    Each batch adds to the stored counts, then re-ranks only the minutes it spans and the minute after each.
    """

    table: str
    k: int = 10

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.records(spark).select("rec_value", "rec_time")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        updated_spans = TimeSpans.of(
            self._counts.upsert(windows.count_words_per_minute(batch_df), batch),
            "minute_start",
        )
        counts = self._counts.read(batch_df.sparkSession).filter(
            updated_spans.widened(60, 60)
        )
        rankings = (
            windows.find_trending_words(counts, self.k)
            .groupBy("minute_start")
            .agg(
                F.collect_list(F.struct("place", "word", "occurrences", "gain")).alias(
                    "ranking"
                )
            )
        )
        affected_minutes = (
            counts.select("minute_start")
            .filter(updated_spans.widened(0, 60))
            .distinct()
        )
        self._rankings.upsert(
            affected_minutes.join(rankings, "minute_start", "left"), batch
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self._rankings.read(spark).select("minute_start", F.inline("ranking"))

    @property
    def _counts(self) -> KeyedTable:
        schema = "minute_start timestamp, word string, occurrences bigint"
        return KeyedTable(
            f"{self.table}/counts",
            schema,
            ["minute_start", "word"],
            merge_by_sum,
            sort_by=["minute_start"],
        )

    @property
    def _rankings(self) -> KeyedTable:
        entry_type = (
            "struct<place: int, word: string, occurrences: bigint, gain: bigint>"
        )
        return KeyedTable(
            f"{self.table}/rankings",
            f"minute_start timestamp, ranking array<{entry_type}>",
            ["minute_start"],
        )


@dataclass(frozen=True, kw_only=True)
class FrequentWords(TopicJob):
    """Track heavy hitters (words with frequency at least `1 / one_in`) in a summary of `4 * one_in` rows.

    Every heavy hitter is reported, and no word below half the threshold is. Estimates undercount by
    at most a quarter of the threshold. The summary row with a null word stores the exact total.
    """

    table: str
    one_in: int = 1000

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.records(spark).select("rec_value")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        words_df = batch_df.select(F.explode(words(F.col("rec_value"))).alias("word"))
        batch_counts = words_df.groupBy("word").agg(F.count("*").alias("estimate"))
        previous_summary = self._latest(batch_df.sparkSession, before=batch)
        estimate_sum = F.sum("estimate").alias("estimate")
        counts = (
            batch_counts.union(previous_summary.filter("word IS NOT NULL"))
            .groupBy("word")
            .agg(estimate_sum)
        )
        total = batch_counts.union(previous_summary.filter("word IS NULL")).agg(
            estimate_sum
        )
        summary = prune_to_heavy_hitters(counts, 4 * self.one_in).unionByName(
            total, allowMissingColumns=True
        )
        BatchFolder(self.table).append(summary, batch)

    def result(self, spark: SparkSession) -> DataFrame:
        summary = self._latest(spark)
        total = summary.filter("word IS NULL").select("estimate").scalar()
        candidates = summary.filter("word IS NOT NULL").withColumn("total_words", total)
        return candidates.filter(
            F.col("estimate") * (2 * self.one_in) >= F.col("total_words")
        )

    def _latest(self, spark: SparkSession, before: Batch | None = None) -> DataFrame:
        folder = BatchFolder(self.table)
        return folder.read(
            spark, "word string, estimate bigint", folder.commits(spark, before)[-1:]
        )
