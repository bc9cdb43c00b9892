"""Segment customers by the distribution of their debits across merchant categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from ledgerhouse.functions.columns import derive, alias_columns, summarize
from ledgerhouse.functions.rules import COMPLETED, DEBIT
from ledgerhouse.operators.joins import FactRows, totals
from ledgerhouse.session import materialize, get_shuffle_partitions
from ledgerhouse.sources.table import Table


def spend_clusters(
    transactions: FactRows, centroid_table: Table, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each spending customer to a cluster, and write the cluster sizes and centroids to ``centroid_table``."""
    debits = transactions.where(f"{COMPLETED} AND {DEBIT} AND merchant_category != ''")
    counts = totals(debits, ["customer_id", "merchant_category"], debits="count(*)")
    counts = materialize(counts.dropna(subset="customer_id"))
    assignments = _assign_clusters(counts, num_clusters, seed)
    shares = derive(
        counts.join(assignments, "customer_id"), share="debits / debit_count"
    )

    # Each customer's shares sum to 1, so the sum of all shares in a cluster equals its customer count.
    per_category = summarize(
        shares, ["cluster_id", "merchant_category"], share="sum(share)"
    )
    with_sizes = derive(
        per_category,
        customers="bigint(round(sum(share) OVER (PARTITION BY cluster_id)))",
    )
    centroid_table.replace(
        with_sizes.selectExpr(
            "cluster_id",
            "customers",
            "merchant_category",
            "share / customers AS mean_share",
        )
    )

    # Expand the squared distance as |c|^2 + sum(x * (x - 2c)), so only a customer's non-zero categories are needed.
    centroids = derive(
        centroid_table.read(),
        squared_length="sum(mean_share * mean_share) OVER (PARTITION BY cluster_id)",
    )
    return summarize(
        shares.join(centroids, ["cluster_id", "merchant_category"]),
        ["customer_id", "debit_count", "cluster_id"],
        centre_distance="sqrt(greatest(max(squared_length) + sum(share * (share - 2 * mean_share)), 0))",
    )


def _assign_clusters(counts: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Run k-means on sparse feature vectors with one dimension per category."""
    indexer = StringIndexer(
        inputCol="merchant_category", outputCol="axis", stringOrderType="alphabetAsc"
    ).fit(counts)
    entries = "sort_array(collect_list(struct(int(axis) AS axis, debits)))"
    per_customer = summarize(
        indexer.transform(counts),
        ["customer_id"],
        debit_count="sum(debits)",
        entries=entries,
    )
    shares = expr("transform(entries, entry -> entry.debits / debit_count)")
    features = _build_sparse_vector(len(indexer.labels), col("entries.axis"), shares)
    profiles = materialize(
        per_customer.select("customer_id", "debit_count", features.alias("features"))
    )
    # Spark's k-means fails with fewer than two distinct points.
    if profiles.select("features").distinct().limit(2).count() < 2:
        return derive(profiles, cluster_id="0").drop("features")
    # Initial centroids are sampled by position, so a seeded run is reproducible only with fixed partitioning and row order.
    repartitioned = profiles.repartition(
        get_shuffle_partitions(counts.sparkSession), "customer_id"
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, predictionCol="cluster_id", initSteps=5, tol=1e-3
    )
    model = k_means.fit(repartitioned.sortWithinPartitions("customer_id"))
    return model.transform(profiles).drop("features")


def _build_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column. Spark has no built-in for this, but a JSON round trip stays in the JVM."""
    fields = struct(
        *alias_columns(type="0", size=lit(size), indices=indices, values=values)
    )
    return from_json(
        to_json(struct(fields.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]
