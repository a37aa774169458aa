"""Merge-on-read upserts on plain Parquet, for clusters without a table format that supports MERGE.

An upsert writes only its input rows, so its cost scales with the batch rather than the table. Reads
merge the stored versions of each key. To limit read amplification, every 16th commit compacts the
previous 15, every 256th the previous 255, and so on. A superseded commit is retained for 16 more
commits so that readers can finish, then deleted if the same process wrote it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.plans.joins import splittable_join
from rillworks.plans.pruning import build_bucket_filter, hash_bucket
from rillworks.sources import filesystem
from rillworks.sources.batch_folder import Batch, BatchFolder, Commit

FOLD_EVERY = 16
N_BUCKETS = 8192
VERSION = "table_version"

MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def keep_newest(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge versions by keeping the latest row for each key."""
    value_cols = [name for name in versions.columns if name not in keys]
    return (
        versions.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), VERSION).alias("newest"))
        .select(*keys, "newest.*")
    )


def keep_all(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows unchanged. Use as the merge function for insert-only tables, where keys never repeat."""
    return versions


def make_aggregate_merge(agg_func: Callable[[str], Column]) -> MergeFunction:
    """Build a merge function that applies an aggregate, such as `F.min`, to every non-key column."""

    def merge(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
        value_cols = [name for name in versions.columns if name not in (*keys, VERSION)]
        return versions.groupBy(*keys).agg(
            *[agg_func(name).alias(name) for name in value_cols]
        )

    return merge


merge_by_sum = make_aggregate_merge(F.sum)


def _count_merged_versions(version: int) -> int:
    n_versions = 1
    while version % (n_versions * FOLD_EVERY) == 0:
        n_versions *= FOLD_EVERY
    return n_versions


def _live_versions(version: int) -> list[int]:
    """Return the commit versions that make up the snapshot at `version`, newest first."""
    return (
        [version, *_live_versions(version - _count_merged_versions(version))]
        if version > 0
        else []
    )


def _get_live_commits(commits: Sequence[Commit]) -> list[Commit]:
    commits_by_version = {commit.position: commit for commit in commits}
    return [
        commits_by_version[version]
        for version in _live_versions(max(commits_by_version, default=0))
    ]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. `merge` combines the stored versions of each key into that row.

    Files are sorted by `sort_by` to enable data skipping for filters on those columns.
    If `lookup_by` is set to one of the key columns, files are sorted by its hash bucket first.
    """

    path: str
    schema: str
    keys: Sequence[str]
    merge: MergeFunction = keep_newest
    sort_by: Sequence[str] = ()
    lookup_by: str | None = None

    def read(self, spark: SparkSession, before: Batch | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the first attempt of batch `before`."""
        live_commits = _get_live_commits(BatchFolder(self.path).commits(spark, before))
        return self._current(self._stored(spark, live_commits), live_commits)

    def lookup(self, keys_df: DataFrame, before: Batch | None = None) -> DataFrame:
        """Like `read`, but filtered to the `lookup_by` values in `keys_df`. Only matching buckets are scanned."""
        spark = keys_df.sparkSession
        live_commits = _get_live_commits(BatchFolder(self.path).commits(spark, before))
        if not live_commits:
            return self._current(self._stored(spark, live_commits), live_commits)
        stored_df = self._stored(
            spark, live_commits, build_bucket_filter(keys_df, self.lookup_by, N_BUCKETS)
        )
        return self._current(
            splittable_join(
                stored_df, keys_df.select(self.lookup_by).distinct(), self.lookup_by
            ),
            live_commits,
        )

    def upsert(self, df: DataFrame, batch: Batch, note: Any = None) -> DataFrame:
        """Upsert rows, which must be unique by key. Replaying a batch is idempotent.

        Returns the upserted rows read back from storage, so downstream outputs can avoid recomputing them.
        """
        spark = df.sparkSession
        folder = BatchFolder(self.path)
        previous_commits = folder.commits(spark, batch)
        live_commits = _get_live_commits(previous_commits)
        version = live_commits[0].position + 1 if live_commits else 1
        df = df.withColumn(VERSION, F.lit(version).cast("long"))
        if to_compact := [
            commit
            for commit in live_commits
            if commit.position > version - _count_merged_versions(version)
        ]:
            compacted_df = self._merged(self._stored(spark, to_compact))
            df = df.unionByName(compacted_df.withColumn(VERSION, F.lit(version - 1)))
        commit = folder.append(self._sorted(df), batch, note=note)

        retained_versions = {
            v for age in range(FOLD_EVERY + 1) for v in _live_versions(version - age)
        }
        for old_commit in previous_commits:
            if old_commit.position not in retained_versions:
                filesystem.delete_owned_folder(spark, old_commit.path)
        return (
            self._stored(spark, [commit])
            .filter(F.col(VERSION) == version)
            .drop(VERSION)
        )

    def version(self, spark: SparkSession, before: Batch | None = None) -> int:
        """Return the number of upserts committed so far, or prior to the first attempt of batch `before`."""
        last_commit = BatchFolder(self.path).last_commit(spark, before)
        return last_commit.position if last_commit else 0

    def note(self, spark: SparkSession, before: Batch | None = None) -> Any:
        """Return the metadata of the last commit (prior to batch `before`, if set), or None if there is no commit."""
        return BatchFolder(self.path).note(spark, before)

    def _sorted(self, df: DataFrame) -> DataFrame:
        if self.lookup_by:
            bucketed_df = df.withColumn(
                "bucket", hash_bucket(self.lookup_by, N_BUCKETS)
            )
            return bucketed_df.sortWithinPartitions("bucket", *self.sort_by)
        return df.sortWithinPartitions(*self.sort_by) if self.sort_by else df

    def _stored(
        self,
        spark: SparkSession,
        commits: Sequence[Commit],
        buckets: Column | None = None,
    ) -> DataFrame:
        stored_df = BatchFolder(self.path).read(
            spark, f"{self.schema}, {VERSION} bigint, bucket int", commits
        )
        return (stored_df if buckets is None else stored_df.filter(buckets)).drop(
            "bucket"
        )

    def _current(
        self, stored_df: DataFrame, live_commits: Sequence[Commit]
    ) -> DataFrame:
        return (
            self._merged(stored_df)
            if live_commits and live_commits[0].position > 1
            else stored_df.drop(VERSION)
        )

    def _merged(self, versions: DataFrame) -> DataFrame:
        return self.merge(versions, self.keys).select(*versions.drop(VERSION).columns)


def list_superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List commit folders that are no longer needed to read the table or replay its last batch.

    Jobs do not delete folders written by an earlier run; a retention job can remove them.
    """
    commits = BatchFolder(table).commits(spark)
    required_commits = {*_get_live_commits(commits), *_get_live_commits(commits[:-1])}
    return [commit.path for commit in commits if commit not in required_commits]
