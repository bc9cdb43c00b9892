"""Run reports and models against a persisted warehouse and write their results back to it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerhouse.catalog import ANALYSIS_MODULES, jobs
from ledgerhouse.functions.columns import summarize, union_all
from ledgerhouse.functions.money import CONVERTED_TOTAL, converted_total
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.session import map_concurrently, short_lived_scratch


def publish_results(warehouse: Warehouse, job_names: Sequence[str]) -> None:
    """Run jobs concurrently using only warehouse data, and overwrite each job's :meth:`Warehouse.result`.

    Any feeds a job reads must already be loaded into the warehouse. Exports do not include delivery
    dates or loss events, so the few reports that use them require a folder of raw tables instead.
    """
    available_jobs = jobs(ANALYSIS_MODULES)
    if unknown_jobs := sorted(set(job_names) - available_jobs.keys()):
        raise ValueError(f"There is no report or model {', '.join(unknown_jobs)}")
    if not warehouse.log.last_run():
        raise FileNotFoundError(f"No warehouse has been built in {warehouse.folder}")

    def publish_result(name: str) -> None:
        with short_lived_scratch():
            warehouse.result(name).replace(
                available_jobs[name](warehouse.spark, warehouse.folder)
            )

    map_concurrently(warehouse.spark, publish_result, dict.fromkeys(job_names))


def compute_result_totals(
    warehouse: Warehouse, control_columns: Mapping[str, str]
) -> DataFrame:
    """Return the row count and control column sum for each given job's stored result. True values count as 1."""
    return union_all(
        summarize(
            warehouse.result(name).read(),
            [],
            job_name=lit(name),
            row_count="count(*)",
            control_total=converted_total(f"sum(CAST({column} AS {CONVERTED_TOTAL}))"),
        )
        for name, column in control_columns.items()
    )
