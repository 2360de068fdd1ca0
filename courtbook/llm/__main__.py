"""Run one corpus query: ``python -m courtbook.llm <query> <source folder> <output>``."""

import argparse
import inspect
from collections.abc import Sequence

from courtbook.llm import queries
from courtbook.session import build_session
from courtbook.sources.tables import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtbook.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and list(
            inspect.signature(query).parameters
        ) == ["spark", "folder"]:
            command = commands.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.set_defaults(query=query)
            command.add_argument(
                "source", help="folder with a <table>.parquet for each corpus table"
            )
            command.add_argument(
                "output", help="where the result is written as Parquet"
            )
    args = parser.parse_args(argv)
    spark = build_session(f"courtbook {args.query.__name__}")
    write_parquet(args.query(spark, args.source), args.output)


if __name__ == "__main__":
    main()
