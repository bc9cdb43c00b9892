"""Registry of built-in jobs. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

ANALYSIS_MODULES = ("ledgerhouse.reports.queries", "ledgerhouse.scoring.queries")
JOB_MODULES = (
    "ledgerhouse.sources.queries",
    "ledgerhouse.plans.queries",
    "ledgerhouse.plans.steps",
    *ANALYSIS_MODULES,
)


def jobs(modules: Iterable[str] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name and in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
