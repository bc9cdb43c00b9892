"""Read export files as rows of ``feed``, ``file_name``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerhouse.files import HadoopPath
from ledgerhouse.functions.columns import derive, summarize, union_all
from ledgerhouse.operators.joins import broadcast_if_small
from ledgerhouse.session import materialize
from ledgerhouse.sources.schemas import FEED_SCHEMAS

LINES_TABLE_SCHEMA = (
    "line_id bigint, feed string, file_name string, line_no int, line_text string"
)

# Glob patterns for a feed's files in an export folder: a single file, numbered files, or a subfolder.
FEED_PATH_GLOBS = ("{feed}.csv*", "{feed}[_-][0-9]*.csv*", "{feed}", "feed={feed}")

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that have already been collected in ``csv_lines.parquet``."""
    return spark.read.schema(LINES_TABLE_SCHEMA).parquet(
        f"{data_dir}/csv_lines.parquet"
    )


def read_export_folder(
    spark: SparkSession,
    folder: str,
    feeds: Iterable[str] = tuple(FEED_SCHEMAS),
    preprocess: Callable[[DataFrame, str], DataFrame] = lambda lines, feed: lines,
) -> DataFrame:
    """Read each feed's files as numbered lines. A feed may have no files, but the folder must exist.

    ``preprocess`` runs on each feed's lines before materialization. It may change columns but must preserve row order.
    """
    export_path = HadoopPath(spark, folder)
    if not export_path.exists():
        raise FileNotFoundError(f"There is no export folder at {folder}")

    def read_feed_lines(feed: str) -> DataFrame:
        pattern = "{" + ",".join(FEED_PATH_GLOBS).format(feed=feed) + "}"
        paths = [f"{export_path}/{pattern}"] if export_path.last_name(pattern) else []
        return preprocess(
            _with_source_metadata(
                spark.read.options(**_TEXT_OPTIONS).text(paths), feed
            ),
            feed,
        )

    return number_lines(union_all(map(read_feed_lines, feeds)))


def watch_export_folder(
    spark: SparkSession, folder: str, feed: str, **options: str | int
) -> DataFrame:
    """Read one feed's files as a stream of text lines. Pass each micro-batch to :func:`number_lines`."""
    return _with_source_metadata(
        spark.readStream.options(**_TEXT_OPTIONS, **options).text(folder), feed
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number each file's lines without sorting them, even if the file is split across tasks.

    A task reads a split sequentially, so its row counter gives the order within the split.
    The counters are materialized once, then offset by the line count of the preceding splits.
    """
    indexed = materialize(
        derive(
            lines,
            _split="xxhash64(file_name, _split_start)",
            _counter="monotonically_increasing_id()",
        ),
        "feed",
    )
    split_stats = summarize(
        indexed,
        ["file_name", "_split_start", "_split"],
        lines="count(*)",
        last="max(_counter)",
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("_split_start")
    )
    offsets = split_stats.select(
        "_split", (cumulative_lines - col("last")).alias("_shift")
    )
    joined = indexed.join(broadcast_if_small(offsets), "_split")
    data_columns = lines.drop("feed", "file_name", "_split_start").columns
    return joined.selectExpr(
        "feed", "file_name", "_counter + _shift AS line_no", *data_columns
    )


def _with_source_metadata(lines: DataFrame, feed: str) -> DataFrame:
    return lines.selectExpr(
        f"'{feed}' AS feed",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS _split_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
