"""Evaluation of users' price alerts without joining ticks to alerts.

The most traded symbols also have the most alerts, so a join of ticks and alerts would grow with
their product. Instead, tick prices and alert bounds are unioned and sorted by price per symbol. Running
aggregates in both directions then summarize the ticks above and below each bound.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, desc_nulls_last, expr, lit

from tickloom.functions.decimals import parse_error_sign
from tickloom.functions.numbers import is_finite, parse_decimal
from tickloom.plans.reuse import block_filter_pushdown, materialize
from tickloom.plans.skew import join_lookup

ALERT_COLUMNS = ("preference_id", "side", "user_id", "symbol", "bound")

# The sort direction of each side's running aggregate.
_SIDES = {"above": desc, "below": asc}
# Sorting within buckets of about 0.1% of the price spreads a hot symbol over many tasks.
_PRICE_BUCKET_SQL = "floor(sign(price) * least(log1p(abs(price)), 1000) * 1024)"


def alert_bounds(preferences: DataFrame) -> DataFrame:
    """Return one row per preference and side whose bound is a plain decimal. Other strings never trigger an alert.

    ``tilt`` is the sign of the rounding error: whether a high-precision bound is above or below its parsed double.
    """
    raw_bounds = preferences.selectExpr(
        "id AS preference_id",
        "user_id",
        "symbol",
        "stack(2, 'above', alert_price_above, 'below', alert_price_below) AS (side, typed)",
    )
    return (
        block_filter_pushdown(raw_bounds.withColumn("bound", parse_decimal("typed")))
        .filter("bound IS NOT NULL")
        .select(*ALERT_COLUMNS, parse_error_sign("typed", "bound").alias("tilt"))
    )


def price_alerts(ticks: DataFrame, preferences: DataFrame) -> DataFrame:
    """Summarize the ticks that strictly crossed each bound: their count, the earliest tick and the latest time."""
    price_levels = (
        ticks.filter(is_finite("price"))
        .groupBy("symbol", "price")
        .agg(
            expr("count(*) AS tick_count"),
            expr(
                "struct(min(event_time) AS first_time, price AS first_price) AS earliest"
            ),
            expr("max(event_time) AS last_time"),
        )
    )
    aggs = {"tick_count": "sum", "earliest": "min", "last_time": "max"}
    triggered = _aggregate_beyond_bounds(price_levels, alert_bounds(preferences), aggs)
    return triggered.select(*ALERT_COLUMNS, "tick_count", "earliest.*", "last_time")


def first_crossings(ticks: DataFrame, preferences: DataFrame) -> DataFrame:
    """Return the tick with the lowest ``seq`` among those that strictly crossed each bound."""
    price_levels = (
        ticks.filter(is_finite("price"))
        .groupBy("symbol", "price")
        .agg(
            expr(
                "struct(min(seq) AS seq, min_by(event_time, seq) AS event_time, price) AS earliest"
            )
        )
    )
    return _aggregate_beyond_bounds(
        price_levels, alert_bounds(preferences), {"earliest": "min"}
    ).select(*ALERT_COLUMNS, "earliest.*")


def _aggregate_beyond_bounds(
    price_levels: DataFrame, bounds: DataFrame, aggs: Mapping[str, str]
) -> DataFrame:
    """For each bound, aggregate the measures of its symbol's price levels strictly beyond it.

    ``aggs`` maps each measure to its aggregate function. Bounds that were never crossed are dropped.
    """
    bound_counts = bounds.groupBy("symbol", expr("bound AS price"), "tilt").agg(
        expr("count(*) AS alerts")
    )
    combined = price_levels.withColumn("tilt", lit(0)).unionByName(
        bound_counts, allowMissingColumns=True
    )
    bucketed = materialize(combined.withColumn("band", expr(_PRICE_BUCKET_SQL)))
    # Sort a bound before ticks at the same price, since they have not crossed it.
    running_aggs = _running_aggregates(
        aggs, "near", ["symbol", "band"], ["price", "tilt"], desc_nulls_last("alerts")
    )
    within_bucket = bucketed.select("*", *running_aggs).filter("alerts > 0")
    across_buckets = (
        bucketed.groupBy("symbol", "band")
        .agg(
            expr("count(alerts) AS marks"),
            *(expr(f"{func}({name}) AS {name}") for name, func in aggs.items()),
        )
        .select(
            "symbol",
            "band",
            "marks",
            *_running_aggregates(aggs, "far", ["symbol"], ["band"]),
        )
        .filter("marks > 0")
    )
    bound_stats = join_lookup(
        within_bucket, across_buckets, ["symbol", "band"], size="marks"
    ).selectExpr(
        "symbol",
        "price AS bound",
        "tilt",
        "alerts",
        *(
            f"{_pairwise_aggregate_sql(func, f'near_{side}_{name}', f'far_{side}_{name}')} AS {side}_{name}"
            for side in _SIDES
            for name, func in aggs.items()
        ),
    )
    return (
        join_lookup(bounds, bound_stats, ["symbol", "bound", "tilt"], size="alerts")
        .selectExpr(
            *ALERT_COLUMNS,
            *(
                f"IF(side = 'above', above_{name}, below_{name}) AS {name}"
                for name in aggs
            ),
        )
        .dropna(subset=list(aggs))
    )


def _running_aggregates(
    aggs: Mapping[str, str],
    prefix: str,
    partition_by: list[str],
    order_by: list[str],
    *tiebreakers: Column,
) -> list[Column]:
    """Build a running aggregate for each side and measure over the preceding rows, excluding the current row."""
    columns = []
    for side, direction in _SIDES.items():
        window = Window.partitionBy(*partition_by).orderBy(
            *map(direction, order_by), *tiebreakers
        )
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        for name, func in aggs.items():
            columns.append(
                expr(f"{func}({name})")
                .over(preceding_rows)
                .alias(f"{prefix}_{side}_{name}")
            )
    return columns


def _pairwise_aggregate_sql(func: str, left: str, right: str) -> str:
    """Return SQL that applies an aggregate function to two values, ignoring nulls as the aggregate would."""
    return {
        "sum": f"coalesce({left} + {right}, {left}, {right})",
        "min": f"least({left}, {right})",
        "max": f"greatest({left}, {right})",
    }[func]
