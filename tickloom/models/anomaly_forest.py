"""Train and apply one isolation forest per feature set and symbol, for all symbols at once.

Each model is a row containing its scaler, threshold, feature names and trees (encoded as two byte
arrays). Models can therefore be stored, filtered and shuffled like any other data, without pickling.
"""

import sys
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, col, expr, unix_micros

from tickloom.functions.decimals import round_derived
from tickloom.models import isolation_trees
from tickloom.operators.features import (
    FEATURES,
    MEANS,
    MODEL_KEY,
    SCALES,
    FeatureSet,
    fit_scalers,
)
from tickloom.operators.slices import filter_symbol
from tickloom.plans.ordered import exact_unit_quantile
from tickloom.plans.parallel import pickle_modules_by_value, task_count
from tickloom.plans.reuse import materialize, materialize_with_metrics
from tickloom.plans.skew import KeySizes, KeySalting, join_lookup, size_aggregates
from tickloom.schemas import TableSpec
from tickloom.settings import CONTAMINATION, SEED, TREE_COUNT, VOLATILE_RANGE_PCT
from tickloom.sources.files import Location
from tickloom.sources.tables import Table

pickle_modules_by_value(isolation_trees, sys.modules[__name__])

FORESTS = TableSpec(
    "anomaly_forests",
    {
        **dict.fromkeys((*MODEL_KEY, "feature_names"), "string"),
        "training_rows": "bigint",
        **dict.fromkeys((*MEANS, *SCALES), "double"),
        "tree_count": "int",
        "threshold": "double",
        "node_features": "binary",
        "node_values": "binary",
    },
    key=MODEL_KEY,
)

# Total rows sampled across all trees. Also the maximum number of rows a task scores at a time for one model.
GROUP_ROWS = TREE_COUNT * isolation_trees.SAMPLE_SIZE

_MODELS_PER_TASK = 500
_ROWS_PER_TASK = 250_000


def train(
    rows: DataFrame, contamination: float = CONTAMINATION, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Train a model for each feature set and symbol with at least two rows. ``rows`` is scanned three times.

    Each model's threshold is the ``1 - contamination`` quantile of all its training scores.

    Each tree samples from all of its symbol's rows, but only sample candidates are shuffled to the task
    that builds the forest. All rows are then scored in salted groups of ``group_rows``.
    """
    scalers_df, metrics = materialize_with_metrics(
        fit_scalers(rows).filter("training_rows >= 2"),
        models=expr("count(*)"),
        **size_aggregates("training_rows"),
    )
    salting = KeySalting(
        KeySizes(
            scalers_df, MODEL_KEY, "training_rows", metrics["total"], metrics["largest"]
        ),
        group_rows,
    )
    n_partitions = task_count(rows.sparkSession, metrics["models"], _MODELS_PER_TASK)

    @arrow_udf("boolean")
    def is_sample_candidate(row_ids: pa.Array, row_counts: pa.Array) -> pa.Array:
        return pa.array(
            isolation_trees.is_sample_candidate(
                row_ids.to_numpy(), row_counts.to_numpy(), TREE_COUNT, SEED
            )
        )

    # (lanes - 1) * group_rows is a lower bound on a model's row count. Underestimating only adds candidates.
    candidates_df = (
        salting.counted(
            rows.select(*MODEL_KEY, unix_micros("row_time").alias("name"), *FEATURES)
        )
        .filter(is_sample_candidate("name", expr(f"(lanes - 1) * {group_rows}L")))
        .drop("lanes")
    )
    cogrouped = _group_for_cogroup(candidates_df, n_partitions).cogroup(
        _group_for_cogroup(scalers_df, n_partitions)
    )
    forests_df = materialize(cogrouped.applyInArrow(_fit_forest, FORESTS.ddl))
    thresholds_df = exact_unit_quantile(
        _score_salted(rows, forests_df, salting),
        MODEL_KEY,
        "isolation_score",
        1 - contamination,
    )
    return (
        join_lookup(forests_df, thresholds_df, MODEL_KEY)
        .withColumn("threshold", col("quantile"))
        .drop("quantile")
    )


def score(
    rows: DataFrame, models: DataFrame, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Add ``isolation_score``, the model's ``threshold`` and ``training_rows``, and the resulting ``decision``.

    A negative decision marks an outlier. Rows without a model are dropped, and the job fails if the input
    features differ from those the model was trained on. Skewed symbols are salted, with the model
    replicated to each salt bucket.
    """
    scored_df = _score_salted(
        rows, models, KeySalting.measure(rows, MODEL_KEY, group_rows)
    )
    return scored_df.withColumn("decision", expr("threshold - isolation_score"))


def classify(
    scored_df: DataFrame, volatile_range_pct: float = VOLATILE_RANGE_PCT
) -> DataFrame:
    """Add ``is_anomaly`` to scored windows, plus ``anomaly_score`` and ``anomaly_type`` for outliers."""
    anomaly_type_expr = f"IF(price_range_pct > {volatile_range_pct!r}D, 'Price volatility', 'Volume spike')"
    return scored_df.selectExpr(
        "*",
        "decision < 0 AS is_anomaly",
        "IF(decision < 0, -100 * decision, NULL) AS anomaly_score",
        f"IF(decision < 0, {anomaly_type_expr}, NULL) AS anomaly_type",
    )


def select_outliers(classified_df: DataFrame) -> DataFrame:
    """Return the outliers among classified windows as anomaly table rows, with a null z-score."""
    return classified_df.filter("is_anomaly").withColumns(
        {
            "price_z_score": expr("double(NULL)"),
            "anomaly_score": round_derived("anomaly_score", 2),
        }
    )


class ForestStore:
    """Model store backed by a single table keyed by feature set and exact symbol."""

    def __init__(self, folder: Location):
        self._table = Table(FORESTS, folder / FORESTS.name)

    def save(self, models: DataFrame) -> None:
        """Upsert ``models``, leaving those of other symbols and feature sets unchanged."""
        self._table.upsert(models, "training")

    def load(
        self, feature_set: FeatureSet | None = None, symbol: str | None = None
    ) -> DataFrame:
        """Load saved models, optionally filtered by feature set or symbol. The result is empty if none match."""
        models = filter_symbol(self._table.read(), symbol)
        return (
            models
            if feature_set is None
            else models.filter(col("feature_set") == feature_set.name)
        )

    def scalers(self) -> DataFrame:
        """Load the saved means and scales, without the trees."""
        return self.load().select(*MODEL_KEY, "feature_names", *MEANS, *SCALES)

    def load_for(self, rows: DataFrame) -> DataFrame:
        """Materialize only the models that ``rows`` need. Unlike ``load``, the result stays valid after a later save."""
        with self._table.held() if self._table.exists() else nullcontext():
            return materialize(
                join_lookup(
                    self.load(),
                    rows.select(*MODEL_KEY).distinct(),
                    MODEL_KEY,
                    "left_semi",
                )
            )


def _score_salted(rows: DataFrame, models: DataFrame, salting: KeySalting) -> DataFrame:
    n_partitions = task_count(rows.sparkSession, salting.sizes.total, _ROWS_PER_TASK)
    schema = f"{rows.schema.toNullable().toDDL()}, isolation_score double, threshold double, training_rows bigint"
    cogrouped = _group_for_cogroup(salting.scatter(rows), n_partitions, "lane").cogroup(
        _group_for_cogroup(salting.replicate(models), n_partitions, "lane")
    )
    return cogrouped.applyInArrow(_score_salted_group, schema)


def _group_for_cogroup(
    rows: DataFrame, n_partitions: int, *extra_keys: str
) -> GroupedData:
    """Group one side of a cogroup. Columns are aliased to avoid ambiguous references when both sides share lineage."""
    aliased_df = rows.selectExpr(*(f"{name} AS {name}" for name in rows.columns))
    return aliased_df.repartition(n_partitions, *MODEL_KEY, *extra_keys).groupBy(
        *map(expr, (*MODEL_KEY, *extra_keys))
    )


def _scale_features(rows: pa.Table, model: dict) -> np.ndarray:
    feature_matrix = np.column_stack([rows[name].to_numpy() for name in FEATURES])
    return (feature_matrix - [model[name] for name in MEANS]) / [
        model[name] for name in SCALES
    ]


def _fit_forest(candidates: pa.Table, scaler: pa.Table) -> pa.Table:
    """Fit a forest and append it to the model's scaler row, with a NaN placeholder for the threshold.

    ``scaler`` is empty for groups with too few training rows.
    """
    node_features, node_values = [], []
    for model in scaler.to_pylist():
        feature_matrix = _scale_features(candidates, model)
        row_ids = candidates["name"].to_numpy()
        features, values = isolation_trees.build_trees(
            feature_matrix, row_ids, TREE_COUNT, SEED
        )
        node_features.append(features.tobytes())
        node_values.append(values.tobytes())
    return (
        scaler.append_column(
            "tree_count", pa.array([TREE_COUNT] * scaler.num_rows, pa.int32())
        )
        .append_column("threshold", pa.array(np.full(scaler.num_rows, np.nan)))
        .append_column("node_features", pa.array(node_features, pa.binary()))
        .append_column("node_values", pa.array(node_values, pa.binary()))
    )


def _score_salted_group(rows: pa.Table, models: pa.Table) -> pa.Table:
    scores = np.empty(0)
    threshold = 0.0
    training_rows = 0
    if rows.num_rows and models.num_rows:
        (model,) = models.to_pylist()
        input_feature_names = pc.unique(rows["feature_names"]).to_pylist()
        if input_feature_names != [model["feature_names"]]:
            raise ValueError(
                f"the model of {model['symbol']!r} was trained on {model['feature_names']}, not {input_feature_names}"
            )
        threshold = model["threshold"]
        training_rows = model["training_rows"]
        features = np.frombuffer(model["node_features"], np.int8)
        values = np.frombuffer(model["node_values"], "<f4")
        scores = isolation_trees.score(
            _scale_features(rows, model),
            features,
            values,
            model["tree_count"],
            training_rows,
        )
    # Spark passes timestamps in the session time zone, but only accepts UTC timestamps in the result.
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in rows.schema
    ]
    return (
        rows.slice(0, len(scores))
        .cast(pa.schema(utc_fields))
        .drop_columns("lane")
        .append_column("isolation_score", pa.array(scores))
        .append_column("threshold", pa.array(np.full(len(scores), threshold)))
        .append_column(
            "training_rows", pa.array(np.full(len(scores), training_rows, np.int64))
        )
    )
