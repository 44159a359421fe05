"""Discovery of named queries and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = (
    "rowsmith.plans.logins",
    "rowsmith.plans.warehouse",
    "rowsmith.plans.sales",
    "rowsmith.plans.quality",
    "rowsmith.plans.workload",
    "rowsmith.plans.advice",
    "rowsmith.plans.upkeep",
    "rowsmith.streaming",
)


def discover_queries(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the `queries` modules' public functions. Each takes a session and input directory."""
    modules = [import_module(f"{package}.queries") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(packages: Sequence[str] = PACKAGES) -> dict[str, str]:
    """Map each query name to DuckDB SQL that computes its default result from the input tables."""
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for package in packages
        for sql_file in sorted(
            resources.files(package).joinpath("sql").iterdir(), key=str
        )
    }
