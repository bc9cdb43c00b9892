"""Per-table outcomes of each run, stored as small JSON files."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.files import HadoopPath
from ledgerhouse.sources.csv_load import LoadSettings

SUCCESS = "success"
ERROR = "error"
SKIPPED = "skipped"
REUSED = "kept"

_SCHEMA = "run_no int, table_name string, status string, seconds double, message string"


@dataclass(frozen=True)
class RunParameters:
    """The parameters of a run, persisted so that it can be resumed with the same settings.

    By default, facts are refreshed incrementally from their latest date, reprocessing ``lookback_days``
    of transactions. Alternatively, ``restate`` recomputes every account and loan with newly delivered
    rows, and ``full_refresh`` rebuilds everything.
    """

    as_of: date
    full_refresh: bool = False
    lookback_days: int = 0
    restate: bool = False
    export_folder: str | None = None
    load: LoadSettings = field(default_factory=LoadSettings)


@dataclass(frozen=True)
class TableOutcome:
    """The result of one table in one run. ``REUSED`` means the run being resumed had already finished it."""

    run_no: int
    table_name: str
    status: str
    seconds: float = 0.0
    message: str | None = None

    @property
    def is_finished(self) -> bool:
        return self.status in (SUCCESS, REUSED)


class RunLog:
    """A warehouse's run history. Runs are numbered from 1; each has a parameters file and a folder of outcomes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = HadoopPath(spark, folder)

    def last_run(self) -> int:
        """Return the number of the latest run, finished or not, or 0 if there are no runs."""
        return int(
            (self._folder.last_name("*.parameters") or "0").removesuffix(".parameters")
        )

    def start_run(self, parameters: RunParameters) -> int:
        run_no = self.last_run() + 1
        self._path(run_no, ".parameters").create_text(
            json.dumps(asdict(parameters), default=date.isoformat)
        )
        return run_no

    def parameters(self, run_no: int) -> RunParameters:
        stored = json.loads(self._path(run_no, ".parameters").read_text())
        as_of = date.fromisoformat(stored.pop("as_of"))
        load = LoadSettings(**stored.pop("load", {}))
        return RunParameters(as_of, load=load, **stored)

    def record(self, outcome: TableOutcome) -> None:
        self._path(outcome.run_no, f"/{outcome.table_name}.json").create_text(
            json.dumps(asdict(outcome))
        )

    def outcomes(self, run_no: int) -> list[TableOutcome]:
        """Return a run's recorded outcomes. Tables still being built when the run was killed have none."""
        folder = self._path(run_no)
        return [
            TableOutcome(**json.loads((folder / name).read_text()))
            for name in folder.names("*.json")
        ]

    def history(self) -> DataFrame:
        """Return all outcomes, with one row per run and table."""
        reader = self._spark.read.schema(_SCHEMA).options(
            recursiveFileLookup=True, pathGlobFilter="*.json"
        )
        return reader.json(str(self._folder))

    def _path(self, run_no: int, suffix: str = "") -> HadoopPath:
        return self._folder / f"{run_no:08d}{suffix}"
