"""Readers for the tables in a data directory, and per-run output paths for query jobs."""

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rillworks.plans.workspace import new_folder
from rillworks.sources.graph_files import parse_edges, parse_names
from rillworks.sources.lines import read_lines
from rillworks.sources.parquet import read_table
from rillworks.sources.topics import FileTopic

MESSAGE_TABLES = ("job_messages", "text_messages", "reading_messages")
# Cutoff timestamp for before/after comparison queries.
CUTOFF = datetime(2025, 3, 15, tzinfo=UTC)

log = logging.getLogger("rillworks").info


def path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def topic(data_dir: str, table: str) -> FileTopic:
    return FileTopic(path(data_dir, table))


def records(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    return reduce(
        DataFrame.union, [topic(data_dir, table).read(spark) for table in tables]
    )


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, path(data_dir, "text_lines"))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, path(data_dir, "search_terms"), "term string")


def read_follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_edges(read_lines(spark, path(data_dir, "follower_lines"))).select(
        "src", "dst"
    )


def read_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_names(read_lines(spark, path(data_dir, "user_lines")))


class OutputPaths:
    """Output paths for a single job run, in a new directory under the shared workspace."""

    def __init__(self, spark: SparkSession):
        self.folder = new_folder(spark, "job")
        self.checkpoint = self.path("checkpoint")
        self.table = self.path("table")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def topic(self, name: str) -> FileTopic:
        return FileTopic(self.path(name))
