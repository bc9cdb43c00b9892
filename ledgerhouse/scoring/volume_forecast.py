"""Forecast daily transaction volume per channel as the recent level times weekday and seasonal factors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, datediff, expr, lit

from ledgerhouse.functions.columns import derive, alias_columns, summarize
from ledgerhouse.functions.rules import COMPLETED
from ledgerhouse.session import materialize

# All three windows are whole weeks, so that each weekday is weighted equally.
BASELINE_DAYS = 28
LEVEL_DAYS = 56
YEAR_DAYS = 364

# Pseudo-count per weekday and seasonal window; shrinks the factors towards 1 when history is sparse.
PRIOR_ROWS = 20


def channel_volume_forecast(
    transactions: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast ``horizon_days`` from ``start_date`` using only earlier data, alongside a flat baseline and actuals."""
    if not 0 < horizon_days <= YEAR_DAYS:
        raise ValueError(f"The forecast covers 1 to {YEAR_DAYS} days")
    completed = transactions.where(f"{COMPLETED} AND channel != ''")
    with_day_offset = derive(
        completed, day=datediff("transaction_date", lit(start_date))
    ).where(f"day < {horizon_days}")
    daily = materialize(
        summarize(with_day_offset, ["channel", "day"], volume="count(*)")
    )
    history = daily.where("day < 0")

    weekday_sums = ", ".join(
        f"sum(if(pmod(day, 7) = {weekday}, volume, 0))" for weekday in range(7)
    )
    channel_stats = summarize(
        history,
        ["channel"],
        baseline_count=f"{_build_volume_sum_sql(-BASELINE_DAYS, 0)} / {BASELINE_DAYS}",
        level=f"{_build_volume_sum_sql(-LEVEL_DAYS, 0)} / least({LEVEL_DAYS}, -min(day))",
        weekdays=f"array({weekday_sums})",
        average_weekday="sum(volume) / 7",
    )
    grid = derive(channel_stats, day=f"explode(sequence(0, {horizon_days - 1}))").join(
        daily, ["channel", "day"], "left"
    )
    weekday_factor = expr(
        f"(weekdays[day % 7] + {PRIOR_ROWS}) / (average_weekday + {PRIOR_ROWS})"
    )
    return grid.select(
        "channel",
        *alias_columns(
            forecast_date=date_add(lit(start_date), "day"),
            actual_count="coalesce(volume, 0)",
        ),
        "baseline_count",
        (
            col("level")
            * weekday_factor
            * _compute_seasonal_factor(history, horizon_days).scalar()
        ).alias("forecast_count"),
    )


def _compute_seasonal_factor(history: DataFrame, horizon_days: int) -> DataFrame:
    """Return last year's all-channel volume ratio of forecast window to level window, or 1 if history is too short."""
    level_start = -YEAR_DAYS - LEVEL_DAYS
    last_year_level = f"({_build_volume_sum_sql(level_start, -YEAR_DAYS)} * {horizon_days} / {LEVEL_DAYS} + {PRIOR_ROWS})"
    last_year_actual = f"({_build_volume_sum_sql(-YEAR_DAYS, horizon_days - YEAR_DAYS)} + {PRIOR_ROWS})"
    return summarize(
        history,
        [],
        season=f"if(min(day) <= {level_start}, {last_year_actual} / {last_year_level}, 1)",
    )


def _build_volume_sum_sql(start_day: int, end_day: int) -> str:
    return f"sum(if(day >= {start_day} AND day < {end_day}, volume, 0))"
