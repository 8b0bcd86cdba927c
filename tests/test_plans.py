"""Tests that skew-resistant operators match their naive equivalents and distribute rows evenly."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_same_rows,
    time_after_open,
    create_df,
    make_tick_rows,
    values,
)
from tickloom.operators.windows import ticks_with_stats
from tickloom.plans.components import connected_components
from tickloom.plans.ordered import exact_unit_quantile, with_previous
from tickloom.plans.parallel import run_concurrently
from tickloom.plans.skew import KeySalting, fits_broadcast, join_lookup
from tickloom.queries import serving
from tickloom.queries.dataset import read
from tickloom.schemas import RAW_TICKS
from tickloom.session import settings_applied


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key"
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_salting_splits_hot_keys_and_null_keys_evenly(skewed):
    bucket_sizes = Counter(
        values(KeySalting.measure(skewed, ["key"], 100).scatter(skewed), "key", "lane")
    )
    assert max(bucket_sizes.values()) < 150
    assert {key for key, salt in bucket_sizes if salt} == {0, None}


def test_salt_buckets_stay_small_with_too_many_hot_keys_to_broadcast(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr("tickloom.plans.skew.MAX_HOT_KEYS", 3)
    monkeypatch.setattr("tickloom.plans.skew.ROWS_PER_LANE", 1)
    non_null_df = skewed.dropna()
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bucket_sizes = Counter(
            values(
                KeySalting.measure(non_null_df, ["key"], 10).scatter(non_null_df),
                "key",
                "lane",
            )
        )
    assert bucket_sizes.total() == 2000
    assert max(bucket_sizes.values()) < 25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_uses_salted_join(
    spark, skewed, how, monkeypatch, plan_of
):
    lookup_df = spark.range(40).selectExpr("id % 20 AS key", "string(id) AS label")
    monkeypatch.setattr("tickloom.plans.skew.ROWS_PER_LANE", 100)
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = join_lookup(skewed, lookup_df, ["key"], how)
        assert "SortMergeJoin" in plan_of(joined_df)
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert "SortMergeJoin" not in plan_of(join_lookup(skewed, lookup_df, ["key"], how))


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("2MB", 2 << 20), ("1g", 1 << 30), ("512b", 512), ("77", 77), ("-1", -1)],
)
def test_broadcast_threshold_uses_session_config(spark, setting, limit):
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert fits_broadcast(spark, limit)
        assert not fits_broadcast(spark, limit + 1)


def test_time_bucketed_lag_handles_gaps_and_nulls(spark):
    rng = random.Random(5)
    rows = [
        {
            "key": rng.choice("aab"),
            "time": time_after_open(minutes=minute),
            "value": rng.choice([None, minute]),
        }
        for minute in rng.sample(range(5000), 300)
    ]
    series_df = create_df(spark, "key string, time timestamp, value bigint", rows)
    bucketed_df = with_previous(
        series_df, "key", "time", "value", split=timedelta(minutes=30)
    )
    assert_same_rows(bucketed_df, with_previous(series_df, "key", "time", "value"))


@pytest.mark.parametrize("share", [0.5, 0.95])
def test_quantile_is_exact(spark, share):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.random(500),
        "narrow": 0.5 + rng.random(500) * 1e-6,
        "tied": rng.integers(0, 4, 500) / 4,
        "single": np.array([0.3]),
    }
    scores_df = create_df(
        spark,
        "key string, score double",
        [{"key": key, "score": x} for key, xs in groups.items() for x in xs],
    )
    actual = dict(
        values(
            exact_unit_quantile(scores_df, ["key"], "score", share), "key", "quantile"
        )
    )
    assert actual == pytest.approx(
        {key: np.quantile(xs, share) for key, xs in groups.items()}, rel=1e-14
    )


def test_components_converge_on_long_chains(spark):
    shuffled_nodes = random.Random(4).sample(range(200, 300), 100)
    edges = [
        *zip(range(99), range(1, 100), strict=True),
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
    ]
    edges += [*((500, leaf) for leaf in range(400, 450)), (700, 700), (1, 0)]
    edges_df = create_df(
        spark,
        "node bigint, other bigint",
        [{"node": src, "other": dst} for src, dst in edges],
    )
    expected = {
        **dict.fromkeys(range(100), 0),
        **dict.fromkeys(shuffled_nodes, 200),
        **dict.fromkeys([*range(400, 450), 500], 400),
    }
    assert dict(values(connected_components(edges_df), "node", "component")) == expected


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(Exception, match="boom"):
        run_concurrently(
            spark,
            [spark.range(3).count, spark.range(1).select(raise_error("boom")).collect],
        )


def test_lookback_and_symbol_filters_are_pushed_down(spark, data_dir, plan_of):
    plan = plan_of(serving.series_intraday(spark, data_dir, symbol="AAA"))
    assert "GreaterThanOrEqual(window_start" in plan
    assert "EqualTo(symbol,AAA)" in plan
    assert "price_stddev" not in plan


def test_top_n_queries_apply_limit_before_shuffle(spark, data_dir, plan_of):
    assert "Partial" in plan_of(serving.top_anomalies_symbol(spark, data_dir))
    assert "TakeOrderedAndProject" in plan_of(serving.top_anomalies(spark, data_dir))


def test_tick_stats_join_avoids_sort_when_build_side_fits_in_memory(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr("tickloom.plans.skew.ROWS_PER_LANE", 10)
    sparse_rows = [
        row
        for minute in range(20)
        for row in make_tick_rows(
            [1.0 + minute, 2.0, None], start=time_after_open(minutes=minute)
        )
    ]
    ticks_df = create_df(
        spark,
        RAW_TICKS,
        sparse_rows * 2
        + make_tick_rows([5.0, 7.0] * 50, "BUSY")
        + make_tick_rows([3.0], None),
    )
    expected = ticks_with_stats(ticks_df).toArrow()
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        hash_join_df = ticks_with_stats(ticks_df)
        assert "Sort" not in plan_of(hash_join_df)
        monkeypatch.setattr("tickloom.plans.skew.MAX_HASHED_BYTES", 10)
        sort_merge_join_df = ticks_with_stats(ticks_df)
        assert "SortMergeJoin" in plan_of(sort_merge_join_df)
        for joined_df in (hash_join_df, sort_merge_join_df):
            assert_same_rows(joined_df, expected)
