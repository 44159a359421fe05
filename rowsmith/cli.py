"""Command-line interface: build or drop a database, or run a named query.

Each command wraps a library function. Its parameters become the command's arguments, and the
first line of its docstring becomes the help text.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from rowsmith.functions.times import resolve_load_time
from rowsmith.plans.logins.build import build_login_database, drop_login_database
from rowsmith.plans.sales.build import build_star_schema, drop_star_schema
from rowsmith.plans.warehouse.build import build_warehouse, drop_warehouse
from rowsmith.registry import discover_queries
from rowsmith.session import get_session
from rowsmith.sources.catalog import Namespace
from rowsmith.sources.inputs import input_path
from rowsmith.sources.store import Store

BUILD_COMMANDS = (build_login_database, build_warehouse, build_star_schema)
TEARDOWN_COMMANDS = (drop_login_database, drop_warehouse, drop_star_schema)


def main(argv: Sequence[str] | None = None, queries: Sequence[Callable] = ()) -> None:
    """Run one of the library's commands, or one of `queries` if any are given."""
    options = vars(build_parser(queries).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rowsmith").setLevel(logging.INFO)
    spark = get_session(options.pop("local"))
    options.pop("runner")(spark, options.pop("function"), **options)


def build_parser(queries: Sequence[Callable] = ()) -> ArgumentParser:
    parser = ArgumentParser("rowsmith", description=__doc__.splitlines()[0])
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(func: Callable, runner: Callable) -> ArgumentParser:
        doc = inspect.getdoc(func)
        command = subparsers.add_parser(
            func.__name__, help=doc.split("\n")[0], description=doc
        )
        command.set_defaults(function=func, runner=runner)
        for parameter in list(
            inspect.signature(func, eval_str=True).parameters.values()
        )[1:]:
            _add_argument(command, parameter)
        return command

    for function in () if queries else BUILD_COMMANDS:
        command = add_command(function, _run_build)
        command.add_argument("namespace", help="the catalog namespace")
        command.add_argument("root", help="the folder under which the tables' files go")
        command.add_argument(
            "--export", help="also copy the tables here, as input for queries"
        )
    for function in () if queries else TEARDOWN_COMMANDS:
        add_command(function, _run_teardown).add_argument(
            "namespace", help="the catalog namespace"
        )
    if not queries:
        add_command(list_unused_files, _run_plainly)
    for function in queries or discover_queries().values():
        command = add_command(function, _run_query)
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
    return parser


def list_unused_files(
    spark: SparkSession, store: str, retention_hours: float = 6
) -> None:
    """Print a store's superseded files that are no longer needed by any reader."""
    for path in Store(spark, store, timedelta(hours=retention_hours)).unused_paths():
        print(path)


def _add_argument(command: ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if default is parameter.empty:
        command.add_argument(parameter.name, metavar="input", help="the folder to read")
    elif value_type is bool:
        command.add_argument(flag, action=BooleanOptionalAction, default=default)
    else:
        command.add_argument(
            flag,
            type=(
                value_type.fromisoformat if issubclass(value_type, date) else value_type
            ),
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            # Manual and scheduled loads default to the current time.
            default=resolve_load_time() if parameter.name == "load_time" else default,
            help="default: %(default)s",
        )


def _run_build(
    spark: SparkSession,
    build: Callable,
    namespace: str,
    root: str,
    export: str | None,
    **options,
) -> None:
    target = Namespace(spark, namespace, root)
    for table in build(target, **options):
        name, df = table.definition.name, table.read()
        print(f"{name}: {df.count()} rows in {target.table_folder(name)}")
        if export:
            df.write.parquet(input_path(export, name))


def _run_plainly(spark: SparkSession, function: Callable, **options) -> None:
    function(spark, **options)


def _run_teardown(spark: SparkSession, drop: Callable, namespace: str) -> None:
    drop(Namespace(spark, namespace))


def _run_query(
    spark: SparkSession,
    function: Callable[..., DataFrame],
    output: str | None,
    **options,
) -> None:
    result = function(spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
