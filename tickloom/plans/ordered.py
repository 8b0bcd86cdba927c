"""Ranks, lags and quantiles that avoid sorting all rows of a hot key in a single task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, lag, max_by, row_number

from tickloom.functions.times import floor_time
from tickloom.plans.reuse import materialize
from tickloom.plans.skew import join_lookup

_QUANTILE_BINS = 16_384


def top_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, overall or per group of ``keys``, ranked in ``score_rank``.

    In both cases each task emits only its local top rows.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(limit)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("score_rank", rank).filter(f"score_rank <= {limit}")


def with_previous(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    split: timedelta | None = None,
) -> DataFrame:
    """Add ``previous``, the lag of ``value_col`` per key ordered by ``time_col``, without skipping nulls.

    With ``split``, each key is sorted in time slices of that length. The last value of each slice is
    carried into the key's next slice as a temporary leading row, which is dropped afterwards.
    """
    if split is None:
        return df.withColumn(
            "previous", lag(value_col).over(Window.partitionBy(key).orderBy(time_col))
        )
    sliced_df = df.withColumn("slice", floor_time(time_col, split))
    carryover_df = (
        sliced_df.groupBy(key, "slice")
        .agg(max_by(value_col, time_col).alias(value_col))
        .withColumn(
            value_col, lag(value_col).over(Window.partitionBy(key).orderBy("slice"))
        )
    )
    slice_window = Window.partitionBy(key, "slice").orderBy(asc_nulls_first(time_col))
    return (
        sliced_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn("previous", lag(value_col).over(slice_window))
        .filter(f"{time_col} IS NOT NULL")
        .drop("slice")
    )


def exact_unit_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, probability: float
) -> DataFrame:
    """Compute the exact, linearly interpolated ``quantile`` per key for ``value_col`` values between 0 and 1.

    Spark's ``percentile`` collects all values of a key in one task. Here a histogram first finds the
    one or two narrow bins around the quantile, and only the distinct values in those bins are sorted.
    """
    counts = materialize(
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("bin", expr(f"floor({value_col} * {_QUANTILE_BINS})"))
    )
    key_window = Window.partitionBy(*keys)
    bins = (
        counts.groupBy(*keys, "bin")
        .agg(F.sum("count").alias("in_bin"))
        .withColumns(
            {
                "before_bin": F.sum("in_bin").over(key_window.orderBy("bin"))
                - col("in_bin"),
                "position": (F.sum("in_bin").over(key_window) - 1) * probability,
            }
        )
        .filter(
            "before_bin <= ceil(position) AND before_bin + in_bin > floor(position)"
        )
    )
    cumulative_count = col("before_bin") + F.sum("count").over(
        Window.partitionBy(*keys, "bin").orderBy(value_col)
    )
    return (
        join_lookup(counts, bins, [*keys, "bin"], size="in_bin")
        .withColumn("up_to_value", cumulative_count)
        .groupBy(*keys, "position")
        .agg(
            expr(
                f"min({value_col}) FILTER (WHERE up_to_value > floor(position)) AS below"
            ),
            expr(
                f"min({value_col}) FILTER (WHERE up_to_value > ceil(position)) AS above"
            ),
        )
        .selectExpr(
            *keys, "below + (above - below) * (position - floor(position)) AS quantile"
        )
    )
