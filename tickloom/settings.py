"""Business defaults. Each can be overridden through an operator or job parameter."""

from datetime import timedelta

# Event-time windows and their watermark delays for late ticks.
STATS_WINDOW = timedelta(minutes=1)
STATS_WATERMARK_DELAY = timedelta(minutes=1)
CHANGE_WINDOW = timedelta(minutes=5)
CHANGE_SLIDE = timedelta(minutes=1)
CHANGE_WATERMARK_DELAY = timedelta(minutes=5)

# Lookback windows. HISTORY_DAYS is relative to midnight; the others are relative to the as_of timestamp.
HISTORY_DAYS = 30
LAST_HOUR = timedelta(hours=1)
LAST_DAY = timedelta(days=1)
LAST_WEEK = timedelta(weeks=1)

# A tick is anomalous beyond this many standard deviations from its window's mean.
Z_THRESHOLD = 2.0
# An isolation forest outlier is attributed to volatility when its price range exceeds this percentage.
VOLATILE_RANGE_PCT = 1.0
# Length of the ranked anomaly lists.
TOP_N = 10

# Models.
TREE_COUNT = 100
SEED = 42
CONTAMINATION = 0.05
PRICE_MODEL_VERSION = "1.0.0"

# Minimum correlation and number of overlapping dates for two symbols to be considered strongly correlated.
STRONG_CORRELATION = 0.9
MIN_COMMON_DATES = 15

# Retention period per table.
RETENTION = {
    "stock_raw_data": timedelta(days=7),
    "stock_analytics": timedelta(days=30),
    "stock_anomalies": timedelta(days=30),
    "stock_predictions": timedelta(days=7),
}
