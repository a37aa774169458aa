"""Build jobs from a name and settings, and run multiple streaming jobs concurrently."""

import dataclasses
import tomllib
import types
import typing
from collections import Counter
from collections.abc import Mapping
from typing import Any
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.jobs import graphs, purge, text, topics
from rillworks.jobs.base import BatchJob
from rillworks.plans.sizing import create_empty_df
from rillworks.sources.kafka import KafkaTopic
from rillworks.sources.topics import FileTopic, Topic
from rillworks.streaming import (
    archive,
    counting,
    forwarding,
    joins,
    keyed_state,
    migration,
    minimum,
    monitors,
    streaks,
    triangles,
)
from rillworks.streaming.job import RunningJob, StreamJob

JOBS: Mapping[str, type[BatchJob | StreamJob]] = {
    "filter_rewrite": forwarding.FilterRewrite,
    "suffix": forwarding.AppendSuffix,
    "prefix": forwarding.PrependPrefix,
    "resume_prefix": forwarding.ResumePrefix,
    "subscribe": forwarding.Subscribe,
    "rekey_by_run": forwarding.RekeyByRun,
    "sender_names": forwarding.AddSenderNames,
    "drop_duplicates": forwarding.DropDuplicates,
    "route_by_terms": forwarding.RouteByTerms,
    "interval_tokens": counting.IntervalTokenCounts,
    "word_count": counting.RunningWordCount,
    "backfilled_word_count": counting.BackfilledWordCount,
    "trending_words": counting.TrendingWords,
    "frequent_words": counting.FrequentWords,
    "latest": keyed_state.LatestPerKey,
    "snapshot": keyed_state.PeriodicSnapshot,
    "minimum": minimum.RunningMinimum,
    "minimum_alerts": minimum.MinimumAlerts,
    "validate_readings": minimum.ValidateReadings,
    "filter_preview": monitors.FilterPreview,
    "match_rate": monitors.SlidingMatchRate,
    "reading_stats": monitors.ReadingStats,
    "sender_sessions": monitors.SenderSessions,
    "silent_keys": monitors.SilentKeys,
    "run_outcomes": monitors.RunOutcomes,
    "active_keys": monitors.ActiveKeys,
    "readings_to_run_starts": joins.ReadingsToRunStarts,
    "run_ends": streaks.ForwardRunEnds,
    "failure_streaks": streaks.FailureStreaks,
    "migrate": migration.MigrateTopic,
    "archive": archive.TopicArchive,
    "live_triangles": triangles.StreamingTriangleCounts,
    "count_lines": text.CountMatchingLines,
    "word_count_files": text.WordCount,
    "estimate_share": text.EstimateShare,
    "word_index": text.BuildWordIndex,
    "vocabulary_sizes": text.EstimateVocabularySizes,
    "export_ranges": topics.ExportRanges,
    "compact_topic": topics.CompactTopic,
    "key_history": topics.WriteHistory,
    "purge_users": purge.PurgeDepartedUsers,
    "load_edges": graphs.LoadEdges,
    "load_names": graphs.LoadNames,
    "check_graph_files": graphs.CheckGraphFiles,
    "triangles_by_name": graphs.TrianglesByName,
    "describe_graph": graphs.DescribeGraph,
    "count_vertices": graphs.CountVertices,
    "position_subgraph": graphs.PositionSubgraph,
}
# Settings that specify a streaming job's output locations.
_OUTPUT_SETTINGS = (
    "checkpoint",
    "target",
    "valid",
    "table",
    "state",
    "output",
    "rejects",
    "links",
    "positions",
)


class JobSettingsError(ValueError):
    """Raised for an invalid job name or settings, before anything is started."""


def open_topic(address: str) -> Topic:
    """Return the topic at `address`, which may end in `?option=value&...`.

    `kafka://host:port[,host:port]/name` accepts `partitions` and any option of Spark's Kafka source or
    sink. Any other address is treated as a `FileTopic` path, and accepts that class's fields as options.
    """
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query, strict_parsing=True))
    if not location.startswith("kafka://"):
        field_types = {
            field.name: field.type for field in dataclasses.fields(FileTopic)[1:]
        }
        if unknown := sorted(set(options) - set(field_types)):
            raise ValueError(f"a file topic has no option {', '.join(unknown)}")
        return FileTopic(
            location,
            **{
                name: _convert_setting(value, field_types[name])
                for name, value in options.items()
            },
        )
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"{address} needs both brokers and a topic name")
    partitions = int(options.pop("partitions")) if "partitions" in options else None
    return KafkaTopic(servers, name, partitions, options)


def get_job_settings(name: str) -> list[dataclasses.Field]:
    """Return the settings that the named job accepts."""
    if name not in JOBS:
        raise JobSettingsError(
            f"unknown job {name!r}; the jobs are: {', '.join(sorted(JOBS))}"
        )
    return list(dataclasses.fields(JOBS[name]))


def build_job(name: str, settings: Mapping[str, Any]) -> BatchJob | StreamJob:
    """Build the named job, converting string settings to the types that the job declares."""
    fields = {field.name: field for field in get_job_settings(name)}
    if unknown := sorted(set(settings) - set(fields)):
        raise JobSettingsError(f"{name} has no setting {', '.join(unknown)}")
    required = [
        field.name for field in fields.values() if field.default is dataclasses.MISSING
    ]
    if missing := [setting for setting in required if not settings.get(setting)]:
        raise JobSettingsError(f"{name} needs the setting {', '.join(missing)}")
    converted = {}
    for setting, value in settings.items():
        try:
            converted[setting] = _convert_setting(value, fields[setting].type)
        except ValueError as error:
            raise JobSettingsError(f"{name}: bad {setting}: {error}") from error
    return JOBS[name](**converted)


def _convert_setting(value: Any, target_type: Any) -> Any:
    if isinstance(target_type, types.UnionType):
        target_type = typing.get_args(target_type)[0]
    if typing.get_origin(target_type) is tuple:
        items = [value] if isinstance(value, str) else value
        return tuple(
            _convert_setting(item, typing.get_args(target_type)[0]) for item in items
        )
    if not isinstance(value, str):
        return value
    if target_type is bool:
        if value.lower() not in ("true", "false"):
            raise ValueError(f"expected true or false, not {value!r}")
        return value.lower() == "true"
    return open_topic(value) if target_type is Topic else target_type(value)


class Application:
    """A set of streaming jobs that share a Spark session and can be started, stopped and resumed independently.

    `configuration` maps a label to a job's settings. The label is also the job's name, unless the
    `job` setting overrides it. Jobs may share inputs, but not outputs or checkpoints.
    """

    def __init__(
        self, spark: SparkSession, configuration: Mapping[str, Mapping[str, Any]]
    ):
        self.spark = spark
        self.jobs: dict[str, StreamJob] = {}
        self.running: dict[str, RunningJob] = {}
        for label, job_config in configuration.items():
            settings = dict(job_config)
            job = build_job(settings.pop("job", label), settings)
            if not isinstance(job, StreamJob):
                raise JobSettingsError(f"{label} is not a streaming job")
            self.jobs[label] = job
        self._refuse_shared_outputs()

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Application":
        """Read the configuration from a TOML file with one section per job."""
        with open(path, "rb") as file:
            return cls(spark, tomllib.load(file))

    def start(self, label: str, drain: bool = False) -> RunningJob:
        """Start one job, or resume it from its checkpoint."""
        if label not in self.jobs:
            raise JobSettingsError(
                f"unknown job {label!r}; this application has: {', '.join(self.jobs)}"
            )
        if label in self.running and self.running[label].is_active:
            raise RuntimeError(f"{label} is already running")
        self.running[label] = self.jobs[label].start(self.spark, drain)
        return self.running[label]

    def stop(self, label: str) -> None:
        """Stop one job without affecting the others."""
        self.running.pop(label).stop()

    def run(self, drain: bool = False) -> None:
        """Start all jobs and block until they terminate. If any job fails, all are stopped."""
        try:
            RunningJob(
                [
                    query
                    for label in self.jobs
                    for query in self.start(label, drain).queries
                ]
            ).wait()
        finally:
            for label in list(self.running):
                self.stop(label)

    def status(self) -> DataFrame:
        """Return `job_name, records_read, result_rows` across all runs, for jobs that track these metrics."""
        reports = create_empty_df(
            self.spark, "job_name string, records_read bigint, result_rows bigint"
        )
        for label, job in self.jobs.items():
            if (status := job.status(self.spark)) is not None:
                reports = reports.union(status.select(F.lit(label), "*"))
        return reports

    def _refuse_shared_outputs(self) -> None:
        outputs = [
            getattr(job, setting, None)
            for job in self.jobs.values()
            for setting in _OUTPUT_SETTINGS
        ]
        location_counts = Counter(
            getattr(output, "address", output).rstrip("/")
            for output in outputs
            if output
        )
        if shared := [
            location for location, count in location_counts.items() if count > 1
        ]:
            raise JobSettingsError(
                f"every job needs outputs of its own, but these are shared: {', '.join(shared)}"
            )
