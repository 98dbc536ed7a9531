"""Predefined queries: functions of ``(spark, data_dir)`` that run a job or operator with its default settings.

Queries write their output to a new folder on shared storage; call the job in :mod:`stintlake.plans` to choose
the location. Where a query can be expressed in SQL, a DuckDB definition of the same name is in the same package,
and the tests check that both return the same result.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = tuple(package.name for package in iter_modules(__path__))


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    queries = {}
    for package in QUERY_PACKAGES:
        module = import_module(f"{__name__}.{package}")
        members = (
            member
            for member in vars(module).values()
            if inspect.getmodule(member) is module
        )
        queries |= {
            query.__name__: query
            for query in members
            if inspect.isfunction(query) and query.__name__[0] != "_"
        }
    return queries


def load_sql_definitions() -> dict[str, str]:
    """Return self-contained DuckDB SQL, keyed by name, that reads from views named after the input tables.

    In the SQL files, ``${name}`` expands to the contents of another file in parentheses. Files with a leading
    underscore are shared fragments and are not returned as definitions.
    """
    templates = {
        entry.name.removesuffix(".sql"): Template(entry.read_text(encoding="utf-8"))
        for package in QUERY_PACKAGES
        for entry in files(f"{__name__}.{package}").iterdir()
        if entry.name.endswith(".sql")
    }

    def render_template(name: str) -> str:
        return templates[name].safe_substitute(
            {
                ref: f"(\n{render_template(ref)})"
                for ref in templates[name].get_identifiers()
            }
        )

    return {
        name: render_template(name)
        for name in sorted(templates)
        if not name.startswith("_")
    }
