"""Mix sources according to target weights, producing shuffled shards of whole documents.

Each source's documents are hashed into blocks. Its target is converted to an exact block quota:
some number of full passes plus a partial pass, with the last block trimmed to the documents needed
to reach the target. A splitting tree distributes the quotas across shards, each shard fetches its
blocks, and its rows are shuffled within the task. No source is ever collected in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    lit,
    rank,
    struct,
    xxhash64,
)

from ledgerhouse.functions.columns import derive, alias_columns, summarize
from ledgerhouse.llm.documents import doc_id, text_or_empty, word_count
from ledgerhouse.llm.splitting_tree import MAX_BLOCKS, SplittingTree
from ledgerhouse.llm.tasks import Columns, map_partitions, ship_package
from ledgerhouse.operators.joins import broadcast_if_small, join_null_safe
from ledgerhouse.operators.slicing import plan_slices
from ledgerhouse.operators.windows import with_totals
from ledgerhouse.session import materialize

Weights = Mapping[str | None, float]

# Limits the size of the per-source tables, which are collected and broadcast. Mixing fails above this limit.
MAX_SOURCES = 100_000

# The last block is filled in random order, unless that misses its capacity by more than this fraction.
FILL_TOLERANCE = 0.01


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``scale`` times the input word count, using each document at most ``max_passes`` times.

    Blocks hold about ``block_documents`` documents, or more if there would be over a billion draws.
    Shards hold about ``shard_blocks`` blocks. Texts go through one shuffle if the draws are small
    enough to broadcast, and two otherwise. The result depends only on the input rows and these
    settings, not on partitioning or row order.
    """

    scale: float = 1.0
    max_passes: int = 3
    block_documents: int = 64
    shard_blocks: int = 64
    seed: int = 0


class Mixture:
    """A weighted mix of rows with ``doc_id``, ``source`` and ``text``, with sizes measured in words.

    A null source is treated as a regular source. Sources with no weight or no words contribute
    nothing. Null or empty texts have size 0, and long texts are never truncated. Ids may be null or
    duplicated; rows with the same id and text are all counted and are sampled together. Empty input
    gives empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        settings: MixSettings = MixSettings(),
    ):
        self._documents = documents
        self._settings = settings
        self._spark = documents.sparkSession
        ship_package(self._spark)
        self._sized = materialize(
            documents.select(doc_id(), *self._keys(), word_count().alias("size"))
        )
        self._sources = broadcast(self._plan_sources(weights))
        cutoffs = materialize(self._endings())
        self._fillers = broadcast_if_small(self._fill_last_blocks(cutoffs))
        self._draws = broadcast_if_small(
            self._deal(cutoffs.orderBy("source_no").collect())
        )

    def documents(self) -> DataFrame:
        """Return the mix with the input schema: one row per sampled occurrence, grouped by shard and shuffled."""
        return self.shards().select("document.*")

    def shards(self) -> DataFrame:
        """Return the rows of :meth:`documents`, in order, as a ``document`` struct with ``shard`` and ``pass_no``."""
        keyed = self._documents.select(*self._keys(), struct("*").alias("document"))
        shuffled = (
            self._place(keyed)
            .repartition("shard")
            .sortWithinPartitions("shard", "luck")
        )
        return shuffled.select("shard", "pass_no", "document")

    def report(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, source ``target`` and words ``taken``.

        ``places`` lists the ``shard`` and the ``position`` within that shard of each sampled occurrence.
        """
        position = rank().over(Window.partitionBy("shard").orderBy("luck")) - 1
        ranked = self._place(self._sized.select("source", "ticket")).withColumn(
            "position", position
        )
        placements = summarize(
            ranked,
            ["source", "ticket"],
            places="sort_array(collect_set(struct(shard, position)))",
        )
        joined = join_null_safe(
            self._in_blocks(self._sized), placements, ["source", "ticket"], "left"
        )
        joined = derive(joined, places="coalesce(places, array())")
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * size(places) AS taken",
            "places",
        )

    def _keys(self) -> list[Column]:
        """Return ``source`` and ``ticket``, a seeded hash that determines a document's block and shard position."""
        doc_hash = xxhash64(lit(self._settings.seed), doc_id(), text_or_empty())
        return alias_columns(source=col("source").cast("string"), ticket=doc_hash)

    def _plan_sources(self, weights: Weights) -> DataFrame:
        totals = _collect_source_rows(
            summarize(self._sized, ["source"], size="sum(size)", documents="count(*)")
        )
        sizes = {row.source: row.size for row in totals}
        targets = compute_capped_targets(
            sizes, weights, self._settings.scale, self._settings.max_passes
        )
        max_draws = self._settings.max_passes * sum(row.documents for row in totals)
        docs_per_block = max(
            self._settings.block_documents, math.ceil(2 * max_draws / MAX_BLOCKS)
        )
        plan = {
            "source": pa.array(list(sizes), pa.string()),
            "source_no": pa.array(range(len(sizes)), pa.int32()),
            "source_size": pa.array(sizes.values(), pa.int64()),
            "target": pa.array([targets[source] for source in sizes], pa.float64()),
            "blocks": pa.array(
                [math.ceil(row.documents / docs_per_block) for row in totals],
                pa.int64(),
            ),
        }
        return self._spark.createDataFrame(pa.table(plan))

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        return derive(
            join_null_safe(df, self._sources, ["source"], "inner"),
            block="pmod(ticket, blocks)",
        )

    def _endings(self) -> DataFrame:
        """Return each sampled source's draw ``quota``, last ``block`` and that block's word budget (``room``)."""
        eligible = derive(
            self._in_blocks(self._sized), words="bigint(round(target))"
        ).where("words > 0")
        blocks = summarize(
            eligible,
            ["source_no", "source_size", "blocks", "words", "block"],
            size="sum(size)",
        )
        blocks = materialize(
            derive(
                blocks,
                passes="(words - 1) div source_size",
                rest="(words - 1) % source_size + 1",
            )
        )
        running_totals = with_totals(
            blocks,
            plan_slices(blocks, ["source_no"], ["block"]),
            ["block"],
            {"filled": "size"},
        )
        return running_totals.where(
            "filled - size < rest AND rest <= filled"
        ).selectExpr(
            "source_no",
            "blocks",
            "passes * blocks + block + 1 AS quota",
            "block",
            "rest - (filled - size) AS room",
        )

    def _fill_last_blocks(self, cutoffs: DataFrame) -> DataFrame:
        """Return the hashes (``ticket``) of the documents selected from each source's last drawn block."""
        last_block_docs = self._in_blocks(self._sized).join(
            broadcast(cutoffs), ["source_no", "block"]
        )
        candidates = summarize(
            last_block_docs, ["source_no", "room", "ticket"], size="sum(size)"
        )

        def fill_block(block: pa.Table) -> pa.Table:
            block = block.sort_by("ticket")
            selected = select_first_fit(
                block["size"].to_pylist(), block["room"][0].as_py()
            )
            return block.select(["source_no", "ticket"]).take(
                pa.array(selected, pa.int64())
            )

        return candidates.groupBy("source_no").applyInArrow(
            fill_block, "source_no int, ticket long"
        )

    def _deal(self, cutoffs: Sequence[Row]) -> DataFrame:
        quotas = [cutoff.quota for cutoff in cutoffs]
        num_shards = math.ceil(sum(quotas) / self._settings.shard_blocks)
        tree = SplittingTree(quotas, num_shards, self._settings.seed)

        def generate_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard_ids in (batch["id"].to_pylist() for batch in batches):
                for shard, source_idx, draws in tree.draws(
                    range(shard_ids[0], shard_ids[-1] + 1)
                ):
                    cutoff = cutoffs[source_idx]
                    ones = np.ones(len(draws), np.int32)
                    passes, blocks = divmod(draws, cutoff.blocks)
                    yield shard * ones, cutoff.source_no * ones, passes, blocks, draws == cutoff.quota - 1

        schema = "shard int, source_no int, pass_no long, block long, is_last boolean"
        return map_partitions(self._spark.range(num_shards), generate_draws, schema)

    def _place(self, df: DataFrame) -> DataFrame:
        sampled = self._in_blocks(df).join(self._draws, ["source_no", "block"])
        sampled = sampled.join(
            self._fillers.withColumn("fills", lit(True)),
            ["source_no", "ticket"],
            "left",
        )
        return derive(
            sampled.where("NOT is_last OR fills"),
            luck="xxhash64(ticket, pass_no, source_no)",
        )


def compute_capped_targets(
    sizes: Mapping[str | None, int],
    weights: Weights,
    scale: float = 1.0,
    max_passes: int = 3,
) -> dict[str | None, float]:
    """Allocate word targets by weight, capping each source at ``max_passes`` and redistributing the excess."""
    if scale < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights and the scale cannot be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(scale) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    # Process sources in the order they would hit their cap, so all excess carries over to the remaining ones.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_words * active_weights[source] / remaining_weight,
            max_passes * sizes[source],
        )
        targets[source], remaining_words, remaining_weight = (
            float(target),
            remaining_words - target,
            remaining_weight - active_weights[source],
        )
    return targets


def select_first_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return indices of sizes that sum to roughly ``capacity``, using first fit with a first-fit-decreasing fallback."""

    def fill_error(selected: list[int]) -> int:
        return abs(capacity - sum(sizes[i] for i in selected))

    def first_fit(order: Sequence[int]) -> list[int]:
        selected, skipped, remaining = [], [], capacity
        for i in order:
            if sizes[i] <= remaining:
                selected.append(i)
                remaining -= sizes[i]
            else:
                skipped.append(i)
        return min(
            selected,
            selected + sorted(skipped, key=sizes.__getitem__)[:1],
            key=fill_error,
        )

    in_order_fit = first_fit(range(len(sizes)))
    if fill_error(in_order_fit) <= FILL_TOLERANCE * capacity:
        return in_order_fit
    return min(
        in_order_fit,
        first_fit(sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True)),
        key=fill_error,
    )


def assign_cyclic_weights(
    documents: DataFrame, pattern: Sequence[float]
) -> dict[str | None, float]:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and null last."""
    sources = _collect_source_rows(
        documents.select(col("source").cast("string")).distinct()
    )
    return {row.source: weight for row, weight in zip(sources, cycle(pattern))}


def _collect_source_rows(df: DataFrame) -> list[Row]:
    rows = df.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return rows
