"""Tests for isolation forests: tree building, training on Spark, the model store and downstream queries."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit
from pytest import approx

from tests.support import (
    assert_same_rows,
    time_after_open,
    create_df,
    collect_records,
    run_sql,
    values,
)
from tickloom.jobs.anomalies import (
    flag_last_hour,
    training_rows,
    unscored_report_location,
)
from tickloom.models import anomaly_forest, isolation_trees
from tickloom.models.anomaly_forest import ForestStore
from tickloom.models.isolation_trees import LEAF, average_path_length
from tickloom.operators.features import FEATURES, INTRADAY, MEANS, SCALED, SCALES
from tickloom.plans.reuse import materialize
from tickloom.queries import models, models_sql
from tickloom.queries.dataset import AS_OF, scratch_warehouse
from tickloom.schemas import ANALYTICS, ANOMALIES

FEATURE_SCHEMA = "symbol string, window_start timestamp, " + ", ".join(
    f"{name} double" for name in INTRADAY.columns
)


def generate_points_with_outliers(size: int) -> np.ndarray:
    """Generate normally distributed points followed by three outliers."""
    return np.vstack(
        [
            np.random.default_rng(size).normal(size=(size, 3)),
            [[9, 9, 9], [-9, 8, 0], [0, -9, 12]],
        ]
    )


def create_features_df(spark, points_by_symbol: dict):
    rows = [
        {
            "symbol": symbol,
            "window_start": time_after_open(minutes=minute),
            **dict(zip(INTRADAY.columns, map(float, point), strict=True)),
        }
        for symbol, points in points_by_symbol.items()
        for minute, point in enumerate(points)
    ]
    return INTRADAY.rows(create_df(spark, FEATURE_SCHEMA, rows))


def reference_path_lengths(
    sample: np.ndarray,
    points: np.ndarray,
    remaining_depth: int,
    rng: np.random.Generator,
) -> np.ndarray:
    splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
    if not remaining_depth or not len(splittable_features):
        return np.full(len(points), average_path_length(len(sample)))
    feature = rng.choice(splittable_features)
    split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    path_lengths = np.empty(len(points))
    for compare in (np.less_equal, np.greater):
        branch_mask = compare(points[:, feature], split)
        path_lengths[branch_mask] = 1 + reference_path_lengths(
            sample[compare(sample[:, feature], split)],
            points[branch_mask],
            remaining_depth - 1,
            rng,
        )
    return path_lengths


def test_hand_built_tree_returns_expected_scores():
    assert average_path_length(np.array([1, 2, 3, 256])) == approx(
        [0, 1, 1.207392, 10.244771]
    )
    features = np.array([0, LEAF, 2, LEAF, LEAF], np.int8)
    nodes = np.array([5, 1, 0.5, 2, 3], np.float32)
    scores = isolation_trees.score(
        np.array([[5, 0, 9], [6, 0, 0.5], [6, 0, 0.6]]),
        features,
        nodes,
        trees=1,
        training_rows=4,
    )
    assert scores == approx(2 ** (-np.array([1, 2, 3]) / average_path_length(4)))


@pytest.mark.parametrize(("size", "trees"), [(20, 3000), (400, 500)])
def test_scores_match_recursive_reference_implementation(size, trees):
    points = generate_points_with_outliers(size).round(1) * [1, 1, 0]
    rng = np.random.default_rng(0)
    sample_size = min(256, len(points))
    path_lengths = [
        reference_path_lengths(
            rng.permutation(points)[:sample_size],
            points,
            math.ceil(math.log2(sample_size)),
            rng,
        )
        for _ in range(trees)
    ]
    forest = isolation_trees.build_trees(points, np.arange(len(points)), trees, seed=1)
    scores = isolation_trees.score(points, *forest, trees, len(points))
    assert scores == approx(
        2 ** (-np.mean(path_lengths, axis=0) / average_path_length(sample_size)),
        abs=0.025,
    )


@pytest.mark.parametrize("group_rows", [300, 10_000])
def test_injected_outliers_score_highest_and_threshold_uses_all_rows(spark, group_rows):
    features_df = create_features_df(
        spark,
        {
            "HOT": generate_points_with_outliers(1500),
            "COLD": generate_points_with_outliers(200),
            "SAME": [[1, 1, 1]] * 9,
            "TWO": generate_points_with_outliers(0)[:2],
            "ONE": [[0, 0, 0]],
        },
    )
    scored_pdf = anomaly_forest.score(
        features_df,
        anomaly_forest.train(features_df, group_rows=group_rows),
        group_rows,
    ).toPandas()
    assert scored_pdf.groupby("symbol").size().to_dict() == {
        "HOT": 1503,
        "COLD": 203,
        "SAME": 9,
        "TWO": 2,
    }
    for symbol, group in scored_pdf.sort_values("row_time").groupby("symbol"):
        assert group["threshold"].to_numpy() == approx(
            np.quantile(group["isolation_score"], 0.95), rel=1e-13
        )
        if symbol in ("HOT", "COLD"):
            assert (
                group["isolation_score"].iloc[-3:].min()
                > group["isolation_score"].iloc[:-3].max()
            )
            assert (group["decision"] < 0).sum() == math.ceil(0.05 * (len(group) - 1))
        else:
            assert (group["decision"] == 0).all()


def test_job_training_features_support_hot_symbol_path(spark, odd_dir):
    features_df = training_rows(scratch_warehouse(spark, odd_dir), AS_OF)
    skewed_df = materialize(
        features_df.unionByName(
            create_features_df(spark, {"HOTTER": generate_points_with_outliers(1000)})
        )
    )
    assert (
        anomaly_forest.train(skewed_df, group_rows=400).count()
        == anomaly_forest.train(features_df).count() + 1
    )


def test_sampling_is_uniform_and_prefilter_keeps_all_sampled_rows():
    row_ids = 60_000_000 * np.arange(200_000)
    sampled = np.argpartition(
        isolation_trees.sampling_priorities(row_ids, 100, 42), 255
    )[:, :256]
    is_candidate = isolation_trees.is_sample_candidate(row_ids, len(row_ids), 100, 42)
    assert is_candidate[sampled].all() and is_candidate.sum() < 2 * sampled.size
    assert np.bincount(sampled.ravel() // 20_000) == approx([2560] * 10, rel=0.1)
    assert len(np.unique(sampled)) == approx(
        len(row_ids) * (1 - (1 - 256 / len(row_ids)) ** 100), rel=0.01
    )


def test_model_is_independent_of_group_size(spark):
    features_df = create_features_df(
        spark, {"HOT": generate_points_with_outliers(30_000)}
    )
    assert_same_rows(
        *(anomaly_forest.train(features_df, group_rows=size) for size in (1000, 50_000))
    )


def test_model_is_independent_of_row_order_and_other_symbols(spark):
    single_symbol_df = create_features_df(
        spark, {"AAA": generate_points_with_outliers(300)}
    )
    multi_symbol_df = create_features_df(
        spark,
        {
            "ZZZ": generate_points_with_outliers(50),
            "AAA": generate_points_with_outliers(300),
        },
    )
    forests = anomaly_forest.train(single_symbol_df), anomaly_forest.train(
        multi_symbol_df.orderBy("feature_2").repartition(5)
    )
    assert_same_rows(
        *(anomaly_forest.score(single_symbol_df, forest) for forest in forests)
    )


def test_scoring_rejects_mismatched_features(spark):
    features_df = create_features_df(spark, {"AAA": generate_points_with_outliers(10)})
    with pytest.raises(Exception, match="was trained on price_range_pct"):
        anomaly_forest.score(
            features_df.withColumn("feature_names", lit("a,b,c")),
            anomaly_forest.train(features_df),
        ).collect()


def test_save_overwrites_only_the_matching_symbol(spark, folder):
    ForestStore(folder).save(
        anomaly_forest.train(
            create_features_df(
                spark,
                dict.fromkeys(["A/B", "a/b", "A/B "], generate_points_with_outliers(7)),
            )
        )
    )
    ForestStore(folder).save(
        anomaly_forest.train(
            create_features_df(spark, {"a/b": generate_points_with_outliers(17)})
        )
    )
    assert values(ForestStore(folder).load(), "symbol", "training_rows") == [
        ("A/B", 10),
        ("A/B ", 10),
        ("a/b", 20),
    ]
    assert ForestStore(folder).load(symbol="NONE").isEmpty()


def group_by_model(rows: list[dict]) -> dict[tuple, list[dict]]:
    """Group training rows by feature set and symbol, dropping groups with fewer than two rows."""
    grouped = defaultdict(list)
    for row in rows:
        if feature_set := row.get("feature_set") or {
            "daily": "daily",
            "history": "intraday",
        }.get(row["row_set"]):
            grouped[feature_set, row["symbol"]].append(row)
    return {model_key: group for model_key, group in grouped.items() if len(group) >= 2}


@pytest.fixture(scope="module")
def lengths(data_dir) -> dict[tuple, float]:
    """Return the Euclidean norm of each row's scaled feature vector."""
    scaled = run_sql(models_sql.STANDARDIZED_FEATURES, data_dir).to_pylist()
    return {
        (row["row_set"], row["symbol"], row["row_time"]): math.hypot(
            *(row[name] for name in SCALED)
        )
        for row in scaled
    }


@pytest.fixture(scope="module")
def last_hour(spark, data_dir):
    return spark.createDataFrame(models.iforest_score(spark, data_dir).toArrow())


def test_training_covers_all_models_and_flags_high_norm_rows(spark, data_dir, lengths):
    trained = group_by_model(collect_records(models.iforest_train(spark, data_dir)))
    expected = group_by_model(run_sql(models_sql.FEATURE_ROWS, data_dir).to_pylist())
    assert {model_key: len(rows) for model_key, rows in trained.items()} == {
        model_key: len(rows) for model_key, rows in expected.items()
    }
    norms = defaultdict(list)
    for (feature_set, symbol), rows in trained.items():
        assert {row["training_rows"] for row in rows} == {len(rows)}
        assert sum(row["is_outlier"] for row in rows) <= math.ceil(0.05 * len(rows))
        for row in rows:
            row_set = "daily" if feature_set == "daily" else "history"
            norms[row_set, row["is_outlier"]].append(
                lengths[row_set, symbol, row["row_time"]]
            )
    for row_set in ("daily", "history"):
        assert np.mean(norms[row_set, True]) >= 1.5 * np.mean(norms[row_set, False])


def test_unseen_windows_are_flagged_at_expected_rate(last_hour, lengths):
    norms = defaultdict(list)
    for row in collect_records(last_hour):
        assert 0 < row["isolation_score"] < 1
        norms[row["is_anomaly"]].append(
            lengths["recent", row["symbol"], row["window_start"]]
        )
    assert last_hour.count() == sum(row_set == "recent" for row_set, _, _ in lengths)
    assert 0.01 <= len(norms[True]) / last_hour.count() <= 0.15
    assert np.mean(norms[True]) >= 2 * np.mean(norms[False])


def test_model_store_preserves_scalers_and_scores(spark, odd_dir):
    expected = group_by_model(run_sql(models_sql.FEATURE_ROWS, odd_dir).to_pylist())
    for model in collect_records(models.anomaly_model_store(spark, odd_dir)):
        points = np.array(
            [
                [row[name] for name in FEATURES]
                for row in expected.pop((model["feature_set"], model["symbol"]))
            ]
        )
        assert (
            model["training_rows"],
            model["tree_count"],
            model["changed_scores"],
        ) == (len(points), 100, 0)
        assert [model[name] for name in MEANS] == approx(points.mean(axis=0))
        assert [model[name] for name in SCALES] == approx(
            np.where(np.ptp(points, axis=0), points.std(axis=0), 1)
        )
    assert not expected


def assert_only_outliers_changed(result_df, data_dir: str) -> None:
    existing_by_key = {
        (row["symbol"], row["window_start"]): row
        for row in run_sql("FROM stock_anomalies", data_dir).to_pylist()
    }
    for row in collect_records(result_df):
        expected = existing_by_key.get((row["symbol"], row["window_start"]), {})
        if row["is_anomaly"]:
            expected["anomaly_score"] = Decimal(-100 * row["decision"]).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            expected["anomaly_type"] = (
                "Price volatility" if row["price_range_pct"] > 1 else "Volume spike"
            )
        for column in ("price_z_score", "anomaly_score", "anomaly_type"):
            assert row[column] == expected.get(column)


def test_detection_job_updates_only_score_and_type_of_outliers(
    spark, data_dir, last_hour
):
    result_df = models.anomaly_detection_job(spark, data_dir)
    assert_same_rows(
        *(
            df.select("symbol", "window_start", "decision")
            for df in (result_df, last_hour)
        )
    )
    assert_only_outliers_changed(result_df, data_dir)


@pytest.mark.parametrize("dataset", ["data_dir", "odd_dir"])
def test_previous_day_models_score_last_hour_with_saved_scalers(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    result_df = materialize(models.saved_forest_scoring_job(spark, data_dir))
    expected = run_sql(models_sql.LAST_HOUR_BY_YESTERDAYS_SCALERS, data_dir)
    assert_same_rows(result_df.select(*expected.column_names), expected)
    assert result_df.where("(decision IS NULL) <> (training_rows IS NULL)").isEmpty()
    labeled_df = result_df.selectExpr("*", "decision < 0 AS is_anomaly")
    assert_only_outliers_changed(
        labeled_df.join(models.intraday_features(spark, data_dir), list(ANALYTICS.key)),
        data_dir,
    )


def test_scoring_reports_symbols_without_models_and_does_not_modify_store(
    spark, warehouse
):
    def read_model_files() -> dict:
        return {
            file: file.read_bytes()
            for file in Path(warehouse.models.path).rglob("*")
            if file.is_file()
        }

    def read_unscored_report() -> list:
        return values(
            spark.read.parquet(
                unscored_report_location(warehouse, time_after_open()).path
            ),
            "symbol",
            "windows",
        )

    volatile_metrics = {
        "avg_price": "10",
        "max_price": "15",
        "min_price": "5",
        "price_stddev": "4",
    }
    windows = [
        {
            "symbol": symbol,
            "window_start": time_after_open(),
            "window_end": time_after_open(60),
            **volatile_metrics,
        }
        for symbol in ("A", "a")
    ]
    warehouse.table(ANALYTICS).upsert(create_df(spark, ANALYTICS, windows), "first")
    assert flag_last_hour(warehouse, time_after_open()).isEmpty()
    assert (read_unscored_report(), read_model_files()) == ([("A", 1), ("a", 1)], {})

    ForestStore(warehouse.models).save(
        anomaly_forest.train(
            create_features_df(spark, {"A": generate_points_with_outliers(200)})
        )
    )
    files_before = read_model_files()
    for _ in range(2):
        flag_last_hour(warehouse, time_after_open())
        assert values(warehouse.read(ANOMALIES), "symbol", "anomaly_type") == [
            ("A", "Price volatility")
        ]
    assert (read_unscored_report(), read_model_files()) == ([("a", 1)], files_before)
