"""Named queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

A query runs one operator, model or streaming job with its default settings. Any files it writes
go to a new directory under ``spark.checkpoint.dir``. Queries expressible in SQL have a DuckDB
equivalent in ``sql/<name>.sql``, and the tests compare the two results.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    modules = [
        import_module(f"{__name__}.{m.name}") for m in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the available SQL statements by query name, including the shared CTEs each uses."""
    shared_ctes = _read_sql_files("sql/shared")

    def resolve_dependencies(statement: str) -> list[str]:
        referenced = [
            name
            for name in shared_ctes
            if re.search(rf"\b(FROM|JOIN) {name}\b", statement)
        ]
        return [
            dep
            for name in referenced
            for dep in (*resolve_dependencies(shared_ctes[name]), name)
        ]

    def prepend_ctes(statement: str) -> str:
        ctes = [
            f"{name} AS (\n{shared_ctes[name]})"
            for name in dict.fromkeys(resolve_dependencies(statement))
        ]
        return (
            f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"
            if ctes
            else statement
        )

    return {
        name: prepend_ctes(statement)
        for name, statement in _read_sql_files("sql").items()
    }


def _read_sql_files(folder: str) -> dict[str, str]:
    files = resources.files(__name__).joinpath(folder).iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(files, key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
