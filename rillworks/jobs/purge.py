"""Propagate a topic's user deletions to all stored data about those users."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.functions.parsing import parse_edge_ids, parse_leading_id
from rillworks.jobs.base import BatchJob
from rillworks.operators.social import find_deleted_users
from rillworks.plans.concurrency import run_concurrently
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import materialize, observe
from rillworks.sources import filesystem
from rillworks.sources.lines import read_lines
from rillworks.sources.topics import FileTopic, Topic


@dataclass(frozen=True, kw_only=True)
class PurgeDepartedUsers(BatchJob):
    """Copy messages, follow edges and names to `output`, excluding users whose latest message is a tombstone.

    The outputs are `messages.parquet`, `edges.parquet` and `names.parquet`. They preserve the original
    offsets and line numbers and are committed atomically, so an interrupted job is safe to rerun.
    """

    messages: Topic
    edges: str
    names: str
    output: str

    def run(self, spark: SparkSession) -> DataFrame:
        """Write the purged datasets and return their rows as `part, segment, place, rec_key, content`."""
        key, line = F.col("rec_key"), F.col("line_text")
        sender_id = F.when(
            key.try_cast("long").cast("string") == key, key.try_cast("long")
        )
        src, dst = parse_edge_ids(line)
        datasets = {
            "messages": (self.messages.read(spark).distinct(), sender_id),
            "edges": (
                read_lines(spark, self.edges),
                F.when(dst.isNotNull(), src),
                F.when(src.isNotNull(), dst),
            ),
            "names": (read_lines(spark, self.names), parse_leading_id(line)),
        }
        with filesystem.new_output(spark, self.output) as staging_dir:
            deleted_users = materialize(find_deleted_users(self.messages.read(spark)))
            copy_tasks = [
                partial(
                    _copy_excluding_users,
                    deleted_users,
                    f"{staging_dir}/{name}.parquet",
                    *dataset,
                )
                for name, dataset in datasets.items()
            ]
            n_messages, n_edges, n_names = run_concurrently(spark, *copy_tasks)
        self.echo(
            f"Removed {n_messages} messages, {n_edges} edge lines and {n_names} name lines"
        )
        return self._stored(spark)

    def _stored(self, spark: SparkSession) -> DataFrame:
        records = FileTopic(f"{self.output}/messages.parquet").read(spark)
        output_dfs = [
            records.selectExpr(
                "'messages'",
                "string(rec_partition)",
                "rec_offset",
                "rec_key",
                "rec_value",
            )
        ]
        for name in ("edges", "names"):
            lines = read_lines(spark, f"{self.output}/{name}.parquet")
            output_dfs.append(
                lines.select(
                    F.lit(name), "file_name", "line_no", F.lit(None), "line_text"
                )
            )
        return reduce(DataFrame.union, output_dfs).toDF(
            "part", "segment", "place", "rec_key", "content"
        )


def _copy_excluding_users(
    departed: DataFrame, path: str, rows: DataFrame, *users: Column
) -> int:
    """Write the rows where no `users` column matches an id in `departed`, and return the number of rows removed."""
    flagged_df, is_deleted = rows, F.lit(False)
    for i, user_id in enumerate(users):
        deletion_flags = departed.selectExpr(f"id AS user_{i}", f"true AS gone_{i}")
        flagged_df = splittable_join(
            flagged_df.withColumn(f"user_{i}", user_id),
            deletion_flags,
            f"user_{i}",
            "left",
        )
        is_deleted |= F.col(f"gone_{i}").isNotNull()
    flagged_df, observation = observe(flagged_df, n_removed=F.count_if(is_deleted))
    flagged_df.filter(~is_deleted).select(rows.columns).write.parquet(path)
    return observation.get["n_removed"]
