"""Size shuffle partitions by row count, for stages whose memory use far exceeds their input size.

Adaptive query execution sizes partitions by compressed bytes and never adds partitions. A task that
then widens, explodes or repeatedly sorts its rows would grow with the table until it spills.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerhouse.session import get_shuffle_partitions

# Roughly the number of fact rows that one task can sort twice in 0.5 GB of memory.
TASK_ROWS_SETTING = "spark.ledgerhouse.taskRows"
TASK_ROWS = 400_000


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, sized for ``row_count`` rows. Spark picks the count if one task per core is enough."""
    spark = df.sparkSession
    num_tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    if num_tasks <= parallelism:
        return df.repartition(*keys)
    return df.repartition(math.ceil(num_tasks / parallelism) * parallelism, *keys)
