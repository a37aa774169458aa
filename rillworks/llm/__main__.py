"""Command-line entry point: `python -m rillworks.llm QUERY --data FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence

from rillworks.llm.queries import QUERIES
from rillworks.session import build_session
from rillworks.sources import filesystem
from rillworks.sources.parquet import write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rillworks.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"rillworks {args.query.__name__}")
    filesystem.raise_if_exists(spark, args.output)
    write_table(args.query(spark, args.data), args.output)


if __name__ == "__main__":
    main()
