"""Catalog of built-in jobs: functions that take a SparkSession and a directory of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from airlattice import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return every public function in the `jobs` modules under `plans` and `streaming`, keyed by name."""
    return {
        name: function
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        if module.name.endswith(".jobs")
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and not name.startswith("_")
    }


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def equivalent_sql(job: Job) -> str | None:
    """Return the independent DuckDB reference query stored alongside the job, or None if there is none."""
    query_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    if not query_file.is_file():
        return None
    shared_file = resources.files("airlattice.plans") / "graph_tables.sql"
    return f"{shared_file.read_text(encoding='utf-8')}SELECT * FROM (\n{query_file.read_text(encoding='utf-8')})"
