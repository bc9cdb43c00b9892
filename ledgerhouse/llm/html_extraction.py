"""Extract the main text of web pages by removing boilerplate repeated across each host.

The token streams of a host's pages are concatenated, and a suffix array finds the long substrings
shared by distinct pages. Blocks covered by them are removed as the site's template; unique text is
kept. Repetition cannot detect user comments, one-off ads or boilerplate on a single-page host, so
blocks that the markup identifies as boilerplate are removed afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    nullif,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhouse.functions.columns import derive, summarize, union_all
from ledgerhouse.llm.documents import valid_utf8_text
from ledgerhouse.llm.html_template import (
    MIN_REPEAT_PAGES,
    BoilerplateConfig,
    BlockCoverage,
    ExtractionResult,
    HostLayout,
    PackedPage,
    PageGroup,
    SlotWordCounts,
    extract_host,
)
from ledgerhouse.llm.repeat_counts import (
    HashGrid,
    sum_counts_by_hash,
    find_shared_cell_indices,
    joined,
    pack,
    delta_encode,
    pack_hashes,
    unpack,
    unpack_ascending,
    unpack_hashes,
)
from ledgerhouse.llm.tasks import Columns, map_slices, ship_package
from ledgerhouse.llm.urls import url_host
from ledgerhouse.operators.joins import broadcast_if_small
from ledgerhouse.session import materialize, get_shuffle_partitions

_RESULT_SCHEMA = (
    "page_id long, url string, text string, repeated_words long, marked_words long"
)
_PACKED_PAGE_SCHEMA = (
    "host long, part long, buckets long, width long, "
    "page_id long, url string, content long, counts boolean, tokens binary, blocks binary"
)
_SKETCH_SCHEMA = "host long, part long, bucket long, first long, cells binary"
_COUNTS_SCHEMA = "bucket long, upper binary, lower binary, places binary, pages binary"
_GROUP_KEYS = ["host", "part"]

# HTML has at most one substring per two bytes, and usually far fewer, so cell collisions are rare.
_CELLS_PER_BYTE = 6

# Maximum number of groups to which a single task replicates a host's metadata.
_FAN_OUT = 1024


def extract_main_text(
    pages: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    group_pages: int = 256,
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the :class:`ExtractionResult` fields for each row's full ``html``.

    Whitespace within a block collapses to one space, and blocks are joined by newlines in page order.
    Null or empty HTML gives empty text. A page without a host is processed on its own. Duplicate
    pages count once and all get the same text. Null ids pass through; empty input gives an empty result.

    A host exceeding ``group_pages`` or ``group_bytes`` is split into groups of about that size. Repeats
    are still counted over the whole host, so neither limit affects the result. Pages are shuffled once,
    unless there are too many large hosts, or duplicate pages in them, to broadcast. A few bits per
    distinct substring in each group are also shuffled, as are the hashes of candidate repeats.
    """
    ship_package(pages.sparkSession)
    keyed_df = derive(
        pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            valid_utf8_text("html"),
        ),
        host=nullif(xxhash64(url_host(col("url"))), xxhash64(lit(""))),
        content="xxhash64(html)",
        address="xxhash64(page_id, url)",
    )
    aggregations = {
        "copies": "count(*)",
        "bytes": "sum(octet_length(html))",
        "original": "min(address)",
    }
    content_stats_df = materialize(
        summarize(keyed_df, ["host", "content"], **aggregations)
    )
    groups_expr = (
        f"ceil(greatest(sum(copies) / {group_pages}, sum(bytes) / {group_bytes}))"
    )
    buckets_expr = f"greatest(ceil(sum(bytes) / {group_bytes}), 1)"
    width_expr = f"greatest(ceil({_CELLS_PER_BYTE} * sum(bytes) / {buckets_expr}), 1)"
    host_stats_df = summarize(
        content_stats_df.where("host IS NOT NULL"),
        ["host"],
        groups=groups_expr,
        buckets=buckets_expr,
        width=width_expr,
        host_pages="count(*)",
    )
    large_hosts_df = broadcast_if_small(host_stats_df.where("groups > 1"))

    small_host_df = keyed_df.where("host IS NOT NULL").join(
        large_hosts_df, "host", "left_anti"
    )
    results = [
        _extract_per_page(keyed_df.where("host IS NULL"), config),
        _extract_per_host(small_host_df, config),
    ]
    if not large_hosts_df.isEmpty():
        duplicates_df = (
            content_stats_df.where("copies > 1")
            .join(large_hosts_df, "host")
            .select("host", "content", "original")
        )
        salted_df = derive(
            keyed_df.join(large_hosts_df, "host").join(
                broadcast_if_small(duplicates_df), ["host", "content"], "left"
            ),
            part="pmod(xxhash64(address, content), groups)",
            counts="original IS NULL OR original = address",
        )
        results.append(
            _SplitHostExtractor(
                salted_df, host_stats_df.where("groups > 1"), config
            ).extract()
        )
    return union_all(results)


def _extract_per_page(pages: DataFrame, config: BoilerplateConfig) -> DataFrame:
    def extract_slice(batch: pa.RecordBatch) -> Columns:
        results = (
            extract_host([html], config)[0] for html in batch["html"].to_pylist()
        )
        return batch["page_id"], batch["url"], *zip(*results)

    return map_slices(
        pages.select("page_id", "url", "html"), "html", extract_slice, _RESULT_SCHEMA
    )


def _extract_per_host(pages: DataFrame, config: BoilerplateConfig) -> DataFrame:
    def extract_pages(rows: pa.Table) -> pa.Table:
        results = extract_host(rows["html"].to_pylist(), config)
        columns = [rows["page_id"], rows["url"], *map(list, zip(*results))]
        return pa.table(columns, ["page_id", "url", *ExtractionResult._fields])

    return (
        pages.select("host", "page_id", "url", "html")
        .groupBy("host")
        .applyInArrow(extract_pages, _RESULT_SCHEMA)
    )


class _SplitHostExtractor:
    """Distributed :func:`extract_host` for hosts split into groups: four passes over one shuffle of the parsed pages.

    1. Each group sketches all its substrings, even those on only one page, since they may recur in another
       group. The sketches are compared in buckets of about a full group's size to find candidate repeats.
    2. Each group counts the pages per substring with a suffix array. The candidates' counts are summed
       by hash, and each group receives the totals for its own repeats only.
    3. Each group counts the covered words per slot.
    4. Each group removes the template identified by the host-level totals.
    """

    def __init__(
        self, salted_df: DataFrame, hosts_df: DataFrame, config: BoilerplateConfig
    ):
        def parse_slice(batch: pa.RecordBatch) -> Columns:
            return *batch.columns[:-1], *zip(
                *map(PackedPage.read, batch["html"].to_pylist())
            )

        self._hosts = hosts_df
        self._rules = config
        self._tasks = get_shuffle_partitions(salted_df.sparkSession)
        source_df = salted_df.select(
            *_GROUP_KEYS,
            *HashGrid._fields,
            "page_id",
            "url",
            "content",
            "counts",
            "html",
        )
        self._pages = map_slices(
            source_df, "html", parse_slice, _PACKED_PAGE_SCHEMA
        ).repartition(self._tasks, *_GROUP_KEYS)

    def extract(self) -> DataFrame:
        config, repeats = self._rules, self._repeats()

        def remove_template(rows: pa.Table, metadata: dict) -> Columns:
            group = PageGroup(_to_packed_pages(rows), config)
            results = group.extract(
                _compute_coverage(group, metadata),
                HostLayout(*map(metadata.get, HostLayout._fields)),
            )
            return rows["page_id"], rows["url"], *map(list, zip(*results))

        # A group with no text blocks has no slot counts, so default to empty arrays.
        metadata_df = derive(
            repeats.join(self._layouts(repeats), _GROUP_KEYS, "left"),
            repeated_slots="coalesce(repeated_slots, array())",
            spared_slots="coalesce(spared_slots, array())",
        )
        return self._each_group(metadata_df, remove_template, _RESULT_SCHEMA).drop(
            *_GROUP_KEYS, "host_pages"
        )

    def _candidates(self) -> DataFrame:
        """Return, per group, the positions (``places``) of substrings that may also occur in another group."""
        config = self._rules

        def build_sketches(rows: pa.Table) -> pa.Table:
            host, part, *grid_shape = (
                rows[name][0].as_py() for name in (*_GROUP_KEYS, *HashGrid._fields)
            )
            grid = HashGrid(*grid_shape)
            cells = grid.of(PageGroup(_to_packed_pages(rows), config).distinct)
            spans = grid.spans(cells).items()
            sketches = [
                (host, part, bucket, span.start, delta_encode(cells[span]))
                for bucket, span in spans
            ]
            return (
                pa.table(list(zip(*sketches)), schema=arrow_schema)
                if sketches
                else arrow_schema.empty_table()
            )

        arrow_schema = to_arrow_schema(StructType.fromDDL(_SKETCH_SCHEMA))
        return self._answers(
            self._pages.groupBy(*_GROUP_KEYS).applyInArrow(
                build_sketches, _SKETCH_SCHEMA
            ),
            _compare,
            ["places"],
        )

    def _repeats(self) -> DataFrame:
        """Return, per group, the positions (``places``) and host-wide counts (``pages``) of repeated substrings."""
        config = self._rules

        def count_substrings(rows: pa.Table, metadata: dict) -> Columns:
            # A duplicate page adds nothing to the counts, but its substrings are emitted to look up their totals.
            group = PageGroup(_to_packed_pages(rows), config)
            grid = HashGrid(*map(metadata.get, HashGrid._fields))
            positions, page_counts = group.count(
                _distinct_page_indices(rows), _unpack_positions(metadata)
            )
            hashes = group.distinct[positions]
            count_rows = [
                (
                    bucket,
                    *pack_hashes(hashes[span]),
                    delta_encode(positions[span]),
                    pack(page_counts[span]),
                )
                for bucket, span in grid.spans(grid.of(hashes)).items()
            ]
            return list(zip(*count_rows))

        counts_df = self._each_group(
            self._candidates(), count_substrings, _COUNTS_SCHEMA
        ).drop("host_pages")
        return self._answers(counts_df, _add_up, ["places", "pages"])

    def _answers(
        self,
        partials_df: DataFrame,
        reducer: Callable[[pa.Table], pa.Table],
        fields: list[str],
    ) -> DataFrame:
        """Apply ``reducer`` to each bucket and return one row per group, with its results collected in ``answers``."""
        buckets = partials_df.repartition(self._tasks, "host", "bucket").groupBy(
            "host", "bucket"
        )
        reduced_df = buckets.applyInArrow(
            reducer, "host long, part long, " + ", ".join(f"{n} binary" for n in fields)
        )
        collected_df = summarize(
            reduced_df, _GROUP_KEYS, answers=collect_list(struct(*fields))
        )
        return derive(
            self._to_groups(self._hosts).join(collected_df, _GROUP_KEYS, "left"),
            answers="coalesce(answers, array())",
        )

    def _layouts(self, repeats: DataFrame) -> DataFrame:
        """Return the :class:`HostLayout` fields per group, with ``repeated_slots`` limited to the group's own slots."""
        config = self._rules

        def count_slot_words(rows: pa.Table, metadata: dict) -> Columns:
            group = PageGroup(_to_packed_pages(rows), config)
            return group.tally(
                _compute_coverage(group, metadata), _distinct_page_indices(rows)
            )

        counts_df = _force_exchange_reuse(
            self._each_group(
                repeats,
                count_slot_words,
                ", ".join(f"{name} long" for name in SlotWordCounts._fields),
            )
        )
        slots_df = summarize(
            counts_df,
            ["host", "slot"],
            **{name: f"sum({name})" for name in SlotWordCounts._fields[1:]},
        )
        slots_df = derive(slots_df, repeats=f"repeated >= {config.share}D * words")
        hosts_df = summarize(
            slots_df,
            ["host"],
            spared_slots="if(every(repeats), array(max(struct(words, slot)).slot), array())",
            spares_articles="2 * sum(ubiquitous) > sum(in_articles)",
        )
        flagged_df = counts_df.select(*_GROUP_KEYS, "slot").join(
            slots_df.select("host", "slot", "repeats"), ["host", "slot"]
        )
        return summarize(
            flagged_df,
            _GROUP_KEYS,
            repeated_slots="collect_list(if(repeats, slot, NULL))",
        ).join(hosts_df, "host")

    def _to_groups(self, hosts_df: DataFrame) -> DataFrame:
        ranges_df = derive(
            hosts_df, relay=f"explode(sequence(0, groups - 1, {_FAN_OUT}))"
        )
        part_expr = f"explode(sequence(relay, least(relay + {_FAN_OUT}, groups) - 1))"
        return derive(
            ranges_df.repartition(self._tasks, "host", "relay"), part=part_expr
        ).drop("relay")

    def _each_group(
        self,
        metadata_df: DataFrame,
        func: Callable[[pa.Table, dict], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each group's pages and its single row of ``metadata_df``."""
        group_columns = [*_GROUP_KEYS, "host_pages"]
        output_schema = StructType.fromDDL(
            ", ".join([*(f"{name} long" for name in group_columns), schema])
        )
        arrow_schema = to_arrow_schema(output_schema)

        def process_group(rows: pa.Table, metadata_table: pa.Table) -> pa.Table:
            (metadata,) = metadata_table.to_pylist()
            if len(rows) and (columns := func(rows, metadata)):
                group_arrays = [
                    pa.repeat(metadata[name], len(columns[0])) for name in group_columns
                ]
                return pa.table([*group_arrays, *columns], schema=arrow_schema)
            return arrow_schema.empty_table()

        # Both sides share lineage, so re-alias their columns to avoid ambiguous references.
        grouped_pages, grouped_metadata = (
            df.toDF(*df.columns).groupBy(*_GROUP_KEYS)
            for df in (self._pages, metadata_df)
        )
        return grouped_pages.cogroup(grouped_metadata).applyInArrow(
            process_group, output_schema
        )


def _compare(bucket: pa.Table) -> pa.Table:
    """Compare a bucket's sketches and return, per group, the positions of substrings that share a cell."""
    shared_indices = find_shared_cell_indices(
        list(map(unpack_ascending, bucket["cells"].to_pylist()))
    )
    positions = [
        delta_encode(offset + indices)
        for offset, indices in zip(bucket["first"].to_pylist(), shared_indices)
    ]
    return pa.table(
        [bucket["host"], bucket["part"], positions], [*_GROUP_KEYS, "places"]
    )


def _add_up(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's page counts across groups and return each group's repeated substrings with their totals."""
    hashes = list(
        map(unpack_hashes, bucket["upper"].to_pylist(), bucket["lower"].to_pylist())
    )
    totals = sum_counts_by_hash(hashes, list(map(unpack, bucket["pages"].to_pylist())))
    candidates = map(unpack_ascending, bucket["places"].to_pylist())
    positions = [
        delta_encode(indices[total >= MIN_REPEAT_PAGES])
        for indices, total in zip(candidates, totals)
    ]
    page_counts = [pack(total[total >= MIN_REPEAT_PAGES]) for total in totals]
    return pa.table(
        [bucket["host"], bucket["part"], positions, page_counts],
        [*_GROUP_KEYS, "places", "pages"],
    )


def _force_exchange_reuse(numeric_df: DataFrame) -> DataFrame:
    """Shuffle each row as one array to block column pruning and filter pushdown, so consumers reuse the exchange."""
    packed_df = numeric_df.select(array(*numeric_df.columns).alias("row")).repartition(
        "row"
    )
    return packed_df.selectExpr(
        *(
            f"coalesce(row[{i}], 0) AS {name}"
            for i, name in enumerate(numeric_df.columns)
        )
    )


def _distinct_page_indices(rows: pa.Table) -> list[int]:
    """Return the indices of the canonical rows that represent each distinct page. Identical rows count once."""
    indexed_rows = enumerate(
        zip(rows["content"].to_pylist(), rows["counts"].to_pylist())
    )
    return list(
        {
            content_hash: i
            for i, (content_hash, is_canonical) in indexed_rows
            if is_canonical
        }.values()
    )


def _to_packed_pages(rows: pa.Table) -> list[PackedPage]:
    return list(map(PackedPage, rows["tokens"].to_pylist(), rows["blocks"].to_pylist()))


def _unpack_positions(metadata: dict) -> np.ndarray:
    return joined(unpack_ascending(result["places"]) for result in metadata["answers"])


def _compute_coverage(group: PageGroup, metadata: dict) -> BlockCoverage:
    page_counts = joined(unpack(result["pages"]) for result in metadata["answers"])
    return group.cover(
        group.sharing_given(_unpack_positions(metadata), page_counts),
        metadata["host_pages"],
    )
