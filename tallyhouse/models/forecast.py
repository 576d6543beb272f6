"""Forecast daily deposit counts per payment channel.

Deposits have a strong weekly seasonality shared by all channels, on top of a slowly changing level.
Seasonality is pooled across channels, which stabilizes the low-volume ones. Each channel's level and
trend are fitted by weighted least squares on its deseasonalized counts. The full history is used,
with exponentially decaying weights and a half-life of six weeks.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import day_of
from tallyhouse.functions.sql_text import literal

HORIZON_DAYS = 14
HALF_LIFE_DAYS = 42

# Ridge penalty that shrinks the slope of channels with a short history, by half at about four weeks.
_SLOPE_PENALTY = 2_000


def forecast_deposits(
    ledger: DataFrame, start: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return daily `forecast` and `actual` counts over the horizon for each channel used before `start`."""
    day_offset = f"datediff({day_of('create_time')}, {literal(start)})"
    daily_counts = (
        ledger.filter("feed = 'deposits' AND channel IS NOT NULL")
        .selectExpr("channel", f"{day_offset} AS day")
        .filter(f"day < {horizon_days}")
        .groupBy("channel", "day")
        .count()
        .groupBy("channel")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("map_from_entries(collect_list(struct(day, count))) AS counts"),
        )
        .filter("first_day < 0")
        .selectExpr("*", f"explode(sequence(first_day, {horizon_days - 1})) AS day")
        .selectExpr(
            "channel",
            "day",
            "pmod(day, 7) AS weekday",
            "coalesce(counts[day], 0) AS actual",
        )
        .selectExpr("*", f"pow(2, day / {HALF_LIFE_DAYS}) AS weight")
    )
    seasonality = (
        daily_counts.filter("day < 0")
        .selectExpr(
            "*",
            f"{_weighted_history_sum('actual')} / {_weighted_history_sum('1')} AS usual",
        )
        .groupBy("weekday")
        .agg(F.expr("(sum(weight * actual) + 1) / (sum(weight * usual) + 1) AS factor"))
    )
    fitted = (
        daily_counts.join(seasonality.hint("broadcast"), "weekday", "left")
        .fillna({"factor": 1.0})
        .selectExpr(
            "*",
            f"{_weighted_history_sum('actual')} / {_weighted_history_sum('factor')} AS level",
            f"day - {_weighted_history_sum('factor * day')} / {_weighted_history_sum('factor')} AS offset",
        )
        .selectExpr(
            "*",
            f"{_weighted_history_sum('actual * offset')} / ({_weighted_history_sum('factor * offset * offset')} + {_SLOPE_PENALTY}) AS slope",
        )
    )
    return fitted.filter("day >= 0").selectExpr(
        "channel",
        f"date_add({literal(start)}, day) AS date",
        "actual",
        "round(greatest(level + slope * offset, 0) * factor, 6) AS forecast",
    )


def _weighted_history_sum(expr: str) -> str:
    """Return SQL for the per-channel weighted sum of `expr` over all days before the forecast start."""
    return f"sum(IF(day < 0, weight * {expr}, NULL)) OVER (PARTITION BY channel)"
