"""Registry of built-in queries and the DuckDB SQL that defines their expected results.

A query is a function taking ``(spark, data_dir)`` in a package's ``queries`` module. If it can be
expressed in SQL, its reference statement has the same name in that package's ``sql`` directory.
Statements read the standard tables by name, directly or through the shared views in ``views.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("sources", "reports", "quality", "plans", "streaming", "models")
ROOT = Path(__file__).parent


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by name."""
    modules = [import_module(f"meterlake.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def with_shared_views(statement: str) -> str:
    """Make a SQL statement self-contained by prepending the shared views as CTEs."""
    views = (ROOT / "views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{statement}\n)"


def load_expected_sql() -> dict[str, str]:
    """Load the available reference SQL statements, keyed by query name."""
    files = sorted(
        file for package in PACKAGES for file in (ROOT / package).glob("sql/*.sql")
    )
    return {
        file.stem: with_shared_views(file.read_text(encoding="utf-8")) for file in files
    }
