"""Assign rows to buckets by binary search over sorted boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, get, lit, when
from pyspark.sql.types import ArrayType


def with_bucket(
    df: DataFrame,
    name: str,
    column: str,
    boundaries: Sequence[str],
    inclusive: bool = True,
) -> DataFrame:
    """Add the bucket index ``name``: the number of ascending, JSON-encoded ``boundaries`` below ``column``.

    Equal boundaries also count if ``inclusive``, and nulls go to bucket 0. The binary search uses one
    projection per tree level to stay in generated code; a fold over the levels would be interpreted.
    """
    level_type = ArrayType(df.schema[column].dataType)
    node_index, value = col(name), col(column)
    bucketed_df = df.withColumn(name, lit(0))
    for height in reversed(range(len(boundaries).bit_length())):
        level_boundaries = boundaries[(1 << height) - 1 :: 2 << height]
        boundary = get(
            from_json(lit(f"[{','.join(level_boundaries)}]"), level_type), node_index
        )
        go_right = boundary <= value if inclusive else boundary < value
        bucketed_df = bucketed_df.withColumn(
            name, 2 * node_index + when(go_right, 1).otherwise(0)
        )
    return bucketed_df
