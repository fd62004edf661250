"""Discovery of reports and streaming jobs by name, and the reports' reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import resources

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "streaming", "learning")


def _iter_public_functions() -> Iterator[tuple[str, Callable, list[str]]]:
    """Yield ``(name, function, parameter names)`` for each public function in the job packages."""
    for package in _PACKAGES:
        package_paths = importlib.import_module(f"postpulse.{package}").__path__
        for module_info in pkgutil.iter_modules(package_paths, f"postpulse.{package}."):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    yield name, function, list(inspect.signature(function).parameters)


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the report entry points, which take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for name, function, parameters in _iter_public_functions()
        if parameters[:2] == ["spark", "data_dir"]
    }


def stream_jobs() -> dict[str, Callable[..., None]]:
    """Return the ``start_*`` functions that take a job and a stream, keyed by unprefixed name."""
    return {
        name.removeprefix("start_"): function
        for name, function, parameters in _iter_public_functions()
        if name.startswith("start_") and parameters[1] in ("messages", "lines", "posts")
    }


def prepend_shared_sql(query: str) -> str:
    """Prepend the definitions in ``shared.sql``, such as parsed and scored posts, to a query."""
    shared_sql = (
        resources.files("postpulse").joinpath("shared.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{query}\n)"


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB query for each report that has an exact result."""
    sql_dirs = [resources.files("postpulse") / package / "sql" for package in _PACKAGES]
    return {
        file.name.removesuffix(".sql"): prepend_shared_sql(
            file.read_text(encoding="utf-8")
        )
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
