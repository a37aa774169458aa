"""An idempotent Parquet sink for `foreachBatch`, with one subfolder per micro-batch.

Spark replays a micro-batch if the job stopped before checkpointing it as complete. Each batch is
therefore written to a staging path and renamed to a path that identifies it. If that path already
exists, the write is skipped. Only one job may write to a folder at a time.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rillworks.plans.sizing import create_empty_df
from rillworks.sources import filesystem

_COMMIT_NAME = re.compile(r"commit=(\d+)_(.+)_(\d+)")
_METADATA_FILE = "_note.json"


class Batch(NamedTuple):
    """The idempotency key of a write: the writer (a streaming query's persistent ID) and the batch number."""

    writer: str
    number: int


class Commit(NamedTuple):
    """A committed batch. `position` is its 1-based sequence number within the folder."""

    position: int
    batch: Batch
    path: str


# Keyed by folder path. Avoids listing all previous commits on every batch of a running job.
_last_commit_cache: dict[str, Commit] = {}


def clear_commit_cache() -> None:
    """Clear the last-commit cache. Call at job startup, as another process may have run the job in the meantime."""
    _last_commit_cache.clear()


@dataclass(frozen=True)
class BatchFolder:
    path: str

    def commits(self, spark: SparkSession, before: Batch | None = None) -> list[Commit]:
        """List commits in order. If `before` is set, include only those preceding that batch's first attempt."""
        matches = filter(
            None,
            map(_COMMIT_NAME.fullmatch, filesystem.list_child_names(spark, self.path)),
        )
        commits = sorted(
            Commit(
                int(match[1]), Batch(match[2], int(match[3])), f"{self.path}/{match[0]}"
            )
            for match in matches
        )
        batches = [commit.batch for commit in commits]
        return commits[: batches.index(before)] if before in batches else commits

    def last_commit(
        self, spark: SparkSession, before: Batch | None = None
    ) -> Commit | None:
        cached_commit = _last_commit_cache.get(self.path)
        if cached_commit and before == (
            cached_commit.batch.writer,
            cached_commit.batch.number + 1,
        ):
            return cached_commit
        return max(self.commits(spark, before), default=None)

    def note(self, spark: SparkSession, before: Batch | None = None) -> Any:
        """Return the metadata stored with `last_commit`, or None if there are no commits."""
        last_commit = self.last_commit(spark, before)
        return last_commit and json.loads(
            filesystem.read_text(spark, f"{last_commit.path}/{_METADATA_FILE}")
        )

    def append(
        self,
        df: DataFrame,
        batch: Batch,
        partition_by: Sequence[str] = (),
        note: Any = None,
    ) -> Commit:
        """Append a batch unless it is already committed. `note` is a small JSON value stored as commit metadata."""
        spark = df.sparkSession
        previous_commit = self.last_commit(spark, before=batch)
        position = previous_commit.position + 1 if previous_commit else 1
        commit = Commit(
            position,
            batch,
            f"{self.path}/commit={position:019d}_{batch.writer}_{batch.number}",
        )
        if filesystem.exists(spark, commit.path):
            # A stateful stream saves its state only when its rows are consumed.
            df.write.format("noop").mode("append").save()
            return commit

        staging_dir = filesystem.staging_path(self.path)
        df.write.partitionBy(*partition_by).parquet(staging_dir)
        if note is not None:
            filesystem.write_text(
                spark, f"{staging_dir}/{_METADATA_FILE}", json.dumps(note)
            )
        filesystem.move(spark, staging_dir, commit.path)
        filesystem.register_owned_folder(commit.path)
        _last_commit_cache[self.path] = commit
        return commit

    def read(
        self, spark: SparkSession, schema: str, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Read the given commits, or all commits by default."""
        paths = [
            commit.path
            for commit in (self.commits(spark) if commits is None else commits)
        ]
        if not paths:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop("commit")
        )
