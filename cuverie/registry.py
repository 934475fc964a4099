"""Registry of jobs that the CLI can run by name."""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

_PACKAGES = (
    "cuverie.plans",
    "cuverie.streaming",
    "cuverie.learning",
    "cuverie.previews",
)
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function):
    """Register a function taking ``(spark, data_dir)`` as a job under its own name, and return it unchanged.

    ``data_dir`` holds the input tables as ``<table>.parquet``. Jobs that write output also take ``output_dir``.
    """
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def equivalent_sql() -> dict[str, str]:
    """Return each job's equivalent DuckDB query, if any. The queries read views named after the input tables."""
    sql_dirs = (resources.files(package) / "sql" for package in _PACKAGES)
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text(encoding="utf-8"))
            for file in files
        )
    )
