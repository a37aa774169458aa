"""Command-line interface: `python -m rillworks run|launch|query ...`."""

import argparse
import dataclasses
import inspect
from collections.abc import Sequence

from rillworks.jobs.launcher import (
    JOBS,
    Application,
    JobSettingsError,
    build_job,
    get_job_settings,
)
from rillworks.queries.catalog import all_queries
from rillworks.session import build_session
from rillworks.sources.parquet import write_table
from rillworks.streaming.job import StreamJob

_DRAIN_HELP = "process what is there now and stop, instead of running on"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    try:
        options.pop("command")(**options)
    except JobSettingsError as error:
        parser.error(str(error))


def _run_job(
    job: str, drain: bool = False, show: bool = False, **settings: str
) -> None:
    job_instance = build_job(job, settings)
    spark = build_session(f"rillworks {job}")
    if not isinstance(job_instance, StreamJob):
        job_instance.run(spark)
    elif show:
        job_instance.result(spark).show(truncate=60)
    elif drain:
        job_instance.drain(spark)
    else:
        job_instance.start(spark).wait()


def _launch_application(configuration: str, drain: bool, status: bool) -> None:
    application = Application.from_file(build_session(), configuration)
    if not status:
        application.run(drain)
    application.status().show(len(application.jobs), truncate=False)


def _run_query(query: str, data: str, output: str | None) -> None:
    result = all_queries()[query](build_session(f"rillworks {query}"), data)
    if output:
        write_table(result, output)
    else:
        result.show(truncate=60)


def _add_subparser(subparsers, name: str, target: object) -> argparse.ArgumentParser:
    description = inspect.getdoc(target)
    return subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rillworks")
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser("run", help="run one job by name")
    run_parser.set_defaults(command=_run_job)
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_class in JOBS.items():
        _add_job_arguments(_add_subparser(job_subparsers, name, job_class), name)

    launch_parser = subparsers.add_parser(
        "launch", help="run the streaming jobs of a TOML file side by side"
    )
    launch_parser.set_defaults(command=_launch_application)
    launch_parser.add_argument("configuration")
    launch_parser.add_argument("--drain", action="store_true", help=_DRAIN_HELP)
    launch_parser.add_argument(
        "--status",
        action="store_true",
        help="only report what the jobs have consumed and hold",
    )

    query_parser = subparsers.add_parser(
        "query", help="answer a named question about a folder of tables"
    )
    query_parser.set_defaults(command=_run_query)
    query_subparsers = query_parser.add_subparsers(
        dest="query", required=True, metavar="QUERY"
    )
    for name, query_fn in all_queries().items():
        subparser = _add_subparser(query_subparsers, name, query_fn)
        subparser.add_argument(
            "--data", required=True, help="the folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--output", help="write the result here instead of showing its first rows"
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: str) -> None:
    for setting in get_job_settings(job):
        if callable(setting.default):
            continue
        required = setting.default is dataclasses.MISSING
        parser.add_argument(
            "--" + setting.name.replace("_", "-"),
            required=required,
            default=argparse.SUPPRESS,
            nargs="+" if getattr(setting.type, "__origin__", None) is tuple else None,
            help=None if required else f"default: {setting.default!r}",
        )
    if issubclass(JOBS[job], StreamJob):
        mode_group = parser.add_mutually_exclusive_group()
        mode_group.add_argument("--drain", action="store_true", help=_DRAIN_HELP)
        mode_group.add_argument(
            "--show",
            action="store_true",
            help="only show the first rows of the job's result so far",
        )
