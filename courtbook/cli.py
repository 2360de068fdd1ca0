"""Command-line interface: ``python -m courtbook <job> <source folder> [options]``.

Each library function that takes a SparkSession and a dataset is exposed as a subcommand, with its
remaining parameters as options. The process exits with a non-zero status if the job fails.
"""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from courtbook import analytics, ingest, models, plans, quality, streaming
from courtbook.plans.publish import FAILED, publish_dataset
from courtbook.session import build_session
from courtbook.sources.database import Database
from courtbook.sources.tables import Dataset, write_parquet
from courtbook.streaming.feeds import StreamOptions

# Read JDBC credentials from the environment to keep them out of process listings.
CREDENTIAL_ENV_VARS = {
    "user": "COURTBOOK_JDBC_USER",
    "password": "COURTBOOK_JDBC_PASSWORD",
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions that return a DataFrame and require only ``spark`` and ``data``."""
    jobs = {}
    for package in (plans, ingest, quality, analytics, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                required = [
                    key
                    for key, parameter in signature.parameters.items()
                    if parameter.default is parameter.empty
                ]
                if (
                    required == ["spark", "data"]
                    and signature.return_annotation is DataFrame
                    and name[0] != "_"
                ):
                    jobs[name] = function
    return jobs


def _database(url: str) -> Database:
    return Database(
        url,
        {
            key: os.environ[name]
            for key, name in CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        },
    )


def _get_optional_params(function: Callable) -> dict[str, tuple[type, object]]:
    """Return the type and default value of each optional parameter."""
    return {
        name: (
            (*typing.get_args(parameter.annotation), parameter.annotation)[0],
            parameter.default,
        )
        for name, parameter in inspect.signature(function).parameters.items()
        if parameter.default is not parameter.empty
    }


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    converters = {
        str: str,
        int: int,
        float: float,
        date: date.fromisoformat,
        Database: _database,
    }
    for name, (param_type, default) in _get_optional_params(function).items():
        if param_type is StreamOptions:
            _add_options(command, param_type)
        elif param_type in converters:
            help_text = None if default is None else f"default: {default}"
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=converters[param_type],
                default=default,
                help=help_text,
            )


def _get_option_values(args: argparse.Namespace, function: Callable) -> dict:
    return {
        name: (
            param_type(**_get_option_values(args, param_type))
            if param_type is StreamOptions
            else getattr(args, name, default)
        )
        for name, (param_type, default) in _get_optional_params(function).items()
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courtbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(find_jobs().items()):
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            epilog="Files for which no folder is named go to scratch space and are gone when the job ends.",
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "source", help="folder with a <table>.parquet for each table"
        )
        command.add_argument("--warehouse", help="folder of the refreshed tables")
        command.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="a table that lies elsewhere",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet rather than show its first rows",
        )
        _add_options(command, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("courtbook").setLevel(logging.INFO)
    spark = build_session(f"courtbook {args.job.__name__}")
    dataset = Dataset(args.source, args.warehouse, dict(args.table))
    result_df = args.job(spark, dataset, **_get_option_values(args, args.job))
    if args.save:
        write_parquet(result_df, args.save)
    else:
        result_df.show(40, truncate=False)
    return int(
        args.job is publish_dataset
        and not result_df.filter(result_df.status == FAILED).isEmpty()
    )
