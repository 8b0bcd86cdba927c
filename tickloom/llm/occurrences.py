"""Find the positions of fingerprints that occur exactly once in the corpus."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, posexplode, sort_array

from tickloom.llm.arrays import flatten_lists, build_list_column, split_text_batches
from tickloom.llm.corpus import ROW_KEY, ROW_KEY_SCHEMA


def find_singleton_positions(
    docs: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], tuple],
    num_parts: int = 1,
) -> DataFrame:
    """Return, per ``ROW_KEY``, the sorted positions (``lone``) of fingerprints that occur only once across all rows.

    Finding singletons instead of duplicates avoids skew from frequent fingerprints. Map-side aggregation
    reduces each to one row per task, and nothing has to be joined back to its many occurrences.

    Args:
        fingerprint_fn: returns a batch's fingerprints as ``num_parts`` arrays of 64-bit parts, followed by the row offsets.
    """
    part_cols = [f"part_{i}" for i in range(num_parts)]

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            *parts, offsets = fingerprint_fn(batch)
            fingerprints = pa.StructArray.from_arrays(
                [part.view(np.int64) for part in parts], part_cols
            )
            yield batch.select(ROW_KEY).append_column(
                "fingerprints", build_list_column(fingerprints, offsets)
            )

    fields = ", ".join(f"{column}: long" for column in part_cols)
    return (
        docs.mapInArrow(
            compute_fingerprints,
            f"{ROW_KEY_SCHEMA}, fingerprints array<struct<{fields}>>",
        )
        .select(*ROW_KEY, posexplode("fingerprints").alias("place", "fingerprint"))
        .select(*ROW_KEY, "place", "fingerprint.*")
        .groupBy(*part_cols)
        .agg(
            count("*").alias("count"),
            *(F.max(column).alias(column) for column in [*ROW_KEY, "place"]),
        )
        .filter("count = 1")
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list("place")).alias("lone"))
    )


def is_repeated(singleton_positions: pa.Array, row_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the fingerprints in a batch that are not listed in their row's ``singleton_positions``."""
    positions, singleton_offsets = flatten_lists(singleton_positions)
    repeated = np.ones(row_offsets[-1], bool)
    repeated[
        positions.to_numpy() + np.repeat(row_offsets[:-1], np.diff(singleton_offsets))
    ] = False
    return repeated
