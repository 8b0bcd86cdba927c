"""Feature engineering and per-symbol scaling for the isolation forests.

Features are computed within a time slice, so a symbol's first row has no volume change. A feature with
a missing input or a zero denominator is 0; features are never null or infinite.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tickloom.functions.numbers import snap_to_zero, percent_of
from tickloom.functions.times import as_utc, utc_midnight
from tickloom.operators.slices import history_windows, recent_bars, recent_windows
from tickloom.plans.ordered import with_previous
from tickloom.plans.skew import join_lookup
from tickloom.settings import LAST_HOUR

MODEL_KEY = ("feature_set", "symbol")
FEATURES, MEANS, SCALES, SCALED = (
    tuple(f"{prefix}_{position}" for position in (1, 2, 3))
    for prefix in ("feature", "mean", "scale", "scaled")
)
# The maximum time span of one symbol's windows sorted in a single task.
SORT_SPAN = timedelta(days=1)


@dataclass(frozen=True)
class FeatureSet:
    """A named, ordered set of three feature columns."""

    name: str
    time_column: str
    columns: tuple[str, str, str]

    def rows(self, features: DataFrame) -> DataFrame:
        """Convert features to the common schema used by scalers and forests, so feature sets can be unioned."""
        is_date_type = dict(features.dtypes)[self.time_column] == "date"
        row_time = (
            utc_midnight(self.time_column) if is_date_type else col(self.time_column)
        )
        return features.select(
            lit(self.name).alias("feature_set"),
            "symbol",
            row_time.alias("row_time"),
            lit(",".join(self.columns)).alias("feature_names"),
            *(
                expr(f"{column} AS {feature}")
                for column, feature in zip(self.columns, FEATURES, strict=True)
            ),
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Restore the original names of the time column and the numbered feature columns."""
        return df.withColumnsRenamed(
            {
                "row_time": self.time_column,
                **dict(zip(FEATURES, self.columns, strict=True)),
            }
        )


DAILY = FeatureSet(
    "daily", "trade_date", ("price_change_pct", "price_range_pct", "volume_change")
)
INTRADAY = FeatureSet(
    "intraday",
    "window_start",
    ("price_range_pct", "volume_change", "price_stddev_norm"),
)


def daily_features(bars: DataFrame) -> DataFrame:
    """Compute daily price change, range and volume change. A symbol has one bar per date, so sorting is cheap."""
    return with_previous(bars, "symbol", "trade_date", "volume").select(
        "trade_date",
        "symbol",
        *_fill_nulls_with_zero(
            price_change_pct=expr("double(price_change_pct)"),
            price_range=expr("double(high_price - low_price)"),
            price_range_pct=percent_of("high_price - low_price", "open_price"),
            volume_change=expr("try_divide(volume, previous) - 1"),
        ),
    )


def intraday_features(
    windows: DataFrame, sort_span: timedelta | None = None
) -> DataFrame:
    """Compute price range, volume change and stddev per window. ``sort_span`` partitions long histories for sorting."""
    return with_previous(
        windows, "symbol", "window_start", "avg_volume", sort_span
    ).select(
        "window_start",
        "symbol",
        *_fill_nulls_with_zero(
            price_range_pct=percent_of("max_price - min_price", "avg_price"),
            volume_change=expr("try_divide(avg_volume, previous) - 1"),
            price_stddev_norm=percent_of("price_stddev", "avg_price"),
        ),
    )


def daily_training_rows(bars: DataFrame, as_of: datetime) -> DataFrame:
    """Build the daily models' training data from the last 30 days of bars."""
    return DAILY.rows(daily_features(recent_bars(bars, as_of)))


def intraday_training_rows(analytics: DataFrame, as_of: datetime) -> DataFrame:
    """Build the intraday models' training data from 30 days of windows, excluding the hour to be scored."""
    training_windows = history_windows(analytics, as_of).filter(
        col("window_start") < as_utc(as_of) - LAST_HOUR
    )
    return INTRADAY.rows(intraday_features(training_windows, SORT_SPAN))


def intraday_scoring_rows(analytics: DataFrame, as_of: datetime) -> DataFrame:
    """Build the intraday models' scoring data from the last hour of windows."""
    return INTRADAY.rows(intraday_features(recent_windows(analytics, as_of, LAST_HOUR)))


def fit_scalers(df: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation per model and feature. A constant feature gets scale 1."""
    means = (
        f"IF(min({feature}) = max({feature}), min({feature}), avg({feature})) AS {mean}"
        for feature, mean in zip(FEATURES, MEANS, strict=True)
    )
    scales = (
        f"IF(min({feature}) < max({feature}) AND stddev_pop({feature}) > 0, stddev_pop({feature}), 1D) AS {scale}"
        for feature, scale in zip(FEATURES, SCALES, strict=True)
    )
    aggregates = ("count(*) AS training_rows", *means, *scales)
    return df.groupBy(*MODEL_KEY, "feature_names").agg(*map(expr, aggregates))


def standardize(df: DataFrame, scalers: DataFrame) -> DataFrame:
    """Add the scaled features. Rows for symbols without a scaler are dropped."""
    scaled = {
        name: snap_to_zero(f"(({feature} - {mean}) / {scale})")
        for name, feature, mean, scale in zip(
            SCALED, FEATURES, MEANS, SCALES, strict=True
        )
    }
    return (
        join_lookup(df, scalers, [*MODEL_KEY, "feature_names"])
        .withColumns(scaled)
        .select(*df.columns, *SCALED)
    )


def _fill_nulls_with_zero(**features: Column) -> list[Column]:
    zero = lit(0.0)
    return [coalesce(value, zero).alias(name) for name, value in features.items()]
