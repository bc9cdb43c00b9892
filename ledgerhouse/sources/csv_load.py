"""Load CSV export lines into raw tables and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerhouse.functions.columns import (
    ColumnTypes,
    derive,
    summarize,
    union_all,
    fill_nulls_with_zero,
)
from ledgerhouse.operators.joins import broadcast_if_small
from ledgerhouse.session import map_concurrently, create_scratch_folder
from ledgerhouse.sources.csv_records import (
    IS_DATA_LINE,
    parse_lines,
    rejected_lines,
    to_typed_records,
)
from ledgerhouse.sources.export_files import read_export_folder
from ledgerhouse.sources.raw import RawTables
from ledgerhouse.sources.schemas import (
    FEED_SCHEMAS,
    TYPE_OVERRIDES,
    get_load_schema,
    get_load_schemas,
)
from ledgerhouse.sources.table import Table

QUARANTINE_TABLE = "rejected_lines"

_FILE_KEY = ["feed", "file_name"]


@dataclass(frozen=True)
class LoadSettings:
    """Options for loading CSV exports.

    ``type_overrides`` sets column types per feed and takes precedence over the standard
    overrides. ``null_text`` is the source's null marker. For ``strict_feeds``, one invalid
    line causes the whole file to be rejected.
    """

    type_overrides: Mapping[str, ColumnTypes] = field(default_factory=dict)
    null_text: str = ""
    strict_feeds: Sequence[str] = ()

    def __post_init__(self) -> None:
        if unknown_feeds := sorted(
            {*self.type_overrides, *self.strict_feeds} - FEED_SCHEMAS.keys()
        ):
            raise ValueError(f"There is no feed {', '.join(unknown_feeds)}")

    def store(self, spark: SparkSession, folder: str) -> FeedStore:
        """Create a store for all feeds, configured with these settings."""
        overrides = {
            feed: {**TYPE_OVERRIDES.get(feed, {}), **self.type_overrides.get(feed, {})}
            for feed in FEED_SCHEMAS
        }
        schemas = {
            feed: get_load_schema(feed, overrides[feed]) for feed in FEED_SCHEMAS
        }
        return FeedStore(spark, folder, schemas, self.null_text, self.strict_feeds)


class FeedStore:
    """A folder with one typed table per feed in ``schemas`` and a quarantine table for rejected lines.

    Loads are idempotent: each one fully overwrites the tables and registers every feed for SQL
    queries as ``raw_<feed>``. Empty fields and ``null_text`` are read as null.
    Invalid lines are rejected individually, except in ``strict_feeds``, where the whole file is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, ColumnTypes] | None = None,
        null_text: str = "",
        strict_feeds: Sequence[str] = (),
    ):
        self.spark = spark
        self.layouts = schemas or get_load_schemas()
        self.null_text = null_text
        self.strict_feeds = strict_feeds
        self.tables = {
            feed: Table(spark, f"{folder}/raw_{feed}") for feed in self.layouts
        }
        self.quarantine = Table(spark, f"{folder}/{QUARANTINE_TABLE}")

    @classmethod
    def temporary(
        cls, spark: SparkSession, schemas: Mapping[str, ColumnTypes] | None = None
    ) -> FeedStore:
        """Create an empty store in a scratch folder."""
        return cls(spark, create_scratch_folder(spark, "feeds"), schemas)

    def raw_tables(self) -> RawTables:
        return RawTables(lambda feed: self.tables[feed].read())

    def table_names(self) -> list[str]:
        return [*(f"raw_{feed}" for feed in self.layouts), QUARANTINE_TABLE]

    def writers(self, lines: DataFrame) -> dict[str, Callable[[], None]]:
        """Return the independent write functions for a load, keyed by table name."""
        feed_writers = [
            partial(self._store_feed, lines, feed, feed in self.strict_feeds)
            for feed in self.layouts
        ]
        return dict(
            zip(
                self.table_names(),
                [*feed_writers, partial(self._set_aside, lines, self.strict_feeds)],
                strict=True,
            )
        )

    def read_exports(self, export_folder: str) -> DataFrame:
        """Read a folder of export files as numbered lines, parsed once and reused by all writes in a load."""

        def parse(raw_lines: DataFrame, feed: str) -> DataFrame:
            return parse_lines(raw_lines, self.layouts[feed], self.null_text)

        return read_export_folder(self.spark, export_folder, self.layouts, parse)

    def load_folder(self, export_folder: str, strict: bool = False) -> DataFrame:
        """Load a folder of export files and return the report from :meth:`load` or :meth:`load_whole_files`."""
        lines = self.read_exports(export_folder)
        return self.load_whole_files(lines) if strict else self.load(lines)

    def load(self, lines: DataFrame) -> DataFrame:
        """Load valid lines and return a per-feed report, with row counts taken from the written tables."""
        map_concurrently(
            self.spark, lambda write: write(), self.writers(lines).values()
        )
        file_counts = summarize(lines, ["feed"], file_count="count(DISTINCT file_name)")
        reject_counts = summarize(
            self.quarantine.read(), ["feed"], rejected_lines="count(*)"
        )
        report = (
            union_all(map(self._profile, self.layouts))
            .join(file_counts, "feed", "left")
            .join(reject_counts, "feed", "left")
        )
        return fill_nulls_with_zero(report, "file_count", "rejected_lines").select(
            "feed",
            "file_count",
            "loaded_rows",
            "rejected_lines",
            "distinct_ids",
            "null_values",
        )

    def load_whole_files(self, lines: DataFrame) -> DataFrame:
        """Load all feeds in strict mode and return a per-file report, with row counts taken from the written tables."""
        self._set_aside(lines, self.layouts)
        map_concurrently(
            self.spark,
            lambda feed: self._store_feed(lines, feed, strict=True),
            self.layouts,
        )
        loaded_rows = union_all(
            table.located(table.current()).selectExpr(
                f"'{feed}' AS feed", "_file_name AS file_name"
            )
            for feed, table in self.tables.items()
        )
        report = (
            summarize(lines, _FILE_KEY, data_lines=f"count_if({IS_DATA_LINE})")
            .join(_summarize_rejected_lines(self.quarantine.read()), _FILE_KEY, "left")
            .transform(derive, accepted="bad_lines IS NULL")
            .join(
                summarize(loaded_rows, _FILE_KEY, stored_rows="count(*)"),
                _FILE_KEY,
                "left",
            )
        )
        return fill_nulls_with_zero(report, "bad_lines", "stored_rows")

    def refused_files(self) -> DataFrame:
        """Return the files rejected in full by the last load, each with its first invalid line and the reason."""
        strict_feeds = self.quarantine.progress("strict_feeds") or ""
        return _summarize_rejected_lines(
            self.quarantine.read().where(col("feed").isin(strict_feeds.split()))
        )

    def _store_feed(self, lines: DataFrame, feed: str, strict: bool) -> None:
        """Overwrite a feed's table. Strict mode records each row's source file in a hidden column for reconciliation."""
        schema, extra_columns = self.layouts[feed], []
        if strict:
            invalid_lines = rejected_lines(
                lines.where(col("feed") == feed), {feed: schema}, self.null_text
            )
            accepted = lines.join(
                broadcast_if_small(invalid_lines.select(_FILE_KEY).distinct()),
                _FILE_KEY,
                "left_anti",
            )
            lines = accepted
            extra_columns = ["file_name AS _file_name"]
        self.tables[feed].replace(
            to_typed_records(
                lines, feed, schema, *extra_columns, null_text=self.null_text
            )
        )
        self.raw_tables().expose(feed)

    def _set_aside(self, lines: DataFrame, strict_feeds: Iterable[str]) -> None:
        invalid_lines = rejected_lines(lines, self.layouts, self.null_text)
        self.quarantine.replace(invalid_lines, strict_feeds=" ".join(strict_feeds))

    def _profile(self, feed: str) -> DataFrame:
        columns = list(self.layouts[feed])
        return summarize(
            self.tables[feed].read(),
            [],
            feed=f"'{feed}'",
            loaded_rows="count(*)",
            distinct_ids=f"count(DISTINCT {columns[0]})",
            null_values="coalesce(sum({}), 0)".format(
                " + ".join(f"int({name} IS NULL)" for name in columns)
            ),
        )


def _summarize_rejected_lines(invalid_lines: DataFrame) -> DataFrame:
    return summarize(
        invalid_lines,
        _FILE_KEY,
        bad_lines="count(*)",
        first_bad_line_no="min(line_no)",
        first_reason="min_by(reason, line_no)",
    )
