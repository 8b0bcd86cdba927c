"""Checkpointing and optimizer barriers that avoid recomputation."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, inline, struct

from tickloom.sources.files import get_shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, keep: str = "true", **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows that satisfy ``keep``, and compute ``metrics`` over all rows in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df.filter(keep)), observation.get


def block_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed below expensive projections.

    Predicate pushdown inlines every expression that a filter references, so a filter on two decoded
    columns would parse each message three times. Pushdown stops at a generator, and this one yields
    each row unchanged within the same stage.
    """
    return rows.select(inline(array(struct("*"))))
