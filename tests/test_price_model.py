"""Tests for price model accuracy, persistence and batch/streaming parity."""

from math import inf, nan

import numpy as np
import pytest
from pytest import approx

from tests.support import time_after_open, collect_records, run_sql, values
from tickloom.queries import models, streams_sql, ticks_sql
from tickloom.schemas import ANALYTICS, PREDICTIONS, RAW_TICKS

FEATURES_SQL = "avg_price, avg_volume, coalesce(price_stddev, 0) AS price_stddev"
TRAINING_TICKS_SQL = f"""
    SELECT symbol, event_time, price, {FEATURES_SQL}
    FROM ({ticks_sql.TICKS_WITH_STATS}) WHERE isfinite(price) AND avg_volume IS NOT NULL
"""
CLOSED_WINDOWS_SQL = f"""
    SELECT symbol, window_end AS event_time, {FEATURES_SQL}
    FROM ({streams_sql.CLOSED_WINDOW_STATS}) WHERE avg_price IS NOT NULL AND avg_volume IS NOT NULL
"""


def test_error_metrics_on_time_based_holdout(spark, data_dir):
    ticks_pdf = run_sql(TRAINING_TICKS_SQL, data_dir).to_pandas()
    is_test = ticks_pdf["event_time"] >= "2024-03-14 00:00Z"
    train_prices = ticks_pdf["price"][~is_test]
    test_prices = ticks_pdf["price"][is_test]
    (metrics,) = collect_records(models.price_model_metrics(spark, data_dir))
    assert (metrics["train_rows"], metrics["test_rows"]) == (
        len(train_prices),
        len(test_prices),
    )
    assert metrics["test_variance"] == approx(np.var(test_prices))
    assert metrics["baseline_rmse"] == approx(
        np.sqrt(np.mean((test_prices - train_prices.mean()) ** 2))
    )
    assert metrics["mae"] <= metrics["rmse"]
    assert 0.9 < metrics["r2"] == approx(1 - metrics["rmse"] ** 2 / np.var(test_prices))
