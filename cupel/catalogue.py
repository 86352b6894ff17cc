"""Discover named queries and load the reference SQL that defines their expected results.

A named query is a public function ``(spark, data_dir) -> DataFrame`` in a package's ``queries``
module. If its result is exact, the package's ``sql`` folder contains a DuckDB statement of the same
name. These statements are written for clarity rather than scale, and the tests compare the Spark
results against them. They expect the input tables to be registered as views.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "quality",
    "plans",
    "incremental",
    "streaming",
    "audits",
    "analytics",
    "sketches",
    "learning",
)


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by function name."""
    modules = [import_module(f"cupel.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_expected_sql(query: Query) -> str | None:
    """Return the full reference SQL for a query, or ``None`` if its result is not exact."""
    package = query.__module__.rpartition(".")[0]
    if not (package and (sql_file := _get_sql_file(package, query.__name__)).is_file()):
        return None
    layer_ctes = _get_sql_file("cupel.plans", "layers").read_text(encoding="utf-8")
    return f"WITH\n{layer_ctes}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"


def _get_sql_file(package: str, name: str) -> Traversable:
    return resources.files(package) / "sql" / f"{name}.sql"
