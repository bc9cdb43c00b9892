"""Fill gaps in monthly time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, coalesce, explode, lead, lit, sequence

from ledgerhouse.functions.columns import derive
from ledgerhouse.functions.dates import calendar_months_between


def fill_missing_months(
    df: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[str],
    through: date | None = None,
) -> DataFrame:
    """Add a row with zero-filled ``measures`` for each missing ``month`` after a group's first month.

    Each group ends at its last month, or at ``through`` if given. Each row is exploded to fill the gap
    after it, which avoids a calendar table join and preserves partitioning.
    """
    next_month = lead("month").over(Window.partitionBy(*group_by).orderBy("month"))
    month_ranges = derive(
        df, _last=coalesce(add_months(next_month, -1), lit(through), "month")
    )
    exploded = derive(
        month_ranges,
        _step=explode(sequence(lit(0), calendar_months_between("month", "_last"))),
    )
    zero_fill_exprs = {name: f"if(_step = 0, {name}, 0)" for name in measures}
    return derive(exploded, month="add_months(month, _step)", **zero_fill_exprs).drop(
        "_last", "_step"
    )
