"""Exact deduplication in three aggregation stages, to avoid shuffling a whole duplicate group to one task.

1. Deduplicate each batch of rows map-side.
2. Merge the per-batch representatives by (digest, salt).
3. Merge the per-salt representatives, at most ``num_salts`` per text, by digest.

Digests are used only for partitioning. Every stage compares the full text, so a hash collision never merges
different texts.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from tickloom.llm.arrays import build_list_column, find_run_offsets, split_text_batches
from tickloom.llm.corpus import anti_join_and_deduplicate, select_texts
from tickloom.llm.storage import materialize

NUM_SALTS = 256
_LOCAL_BATCH_BYTES = 16 << 20


def _sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_duplicate_groups(
    docs: DataFrame,
    num_salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = _sha256,
) -> DataFrame:
    """Group rows by identical text and map each row to the one to keep: the row with the largest id.

    Null text is treated as empty, and null ids rank last. Repeated rows count as duplicates, so exactly one
    row per group is marked ``kept``. Empty input produces an empty result.

    Returns:
        doc_id, keep_id, group_size, kept, digest and text_hash.
    """
    texts = select_texts(docs)
    partition_keys = {
        "digest": digest(col("text")),
        "salt": pmod(xxhash64("doc_id"), lit(num_salts)),
    }
    local_groups = texts.mapInArrow(
        _combine_locally, "doc_id long, text string, members array<long>"
    ).withColumns(partition_keys)
    salted_groups = materialize(
        _combine_salted(
            local_groups, _find_multi_salt_groups(texts.withColumns(partition_keys))
        )
    )
    groups = salted_groups.drop("text").join(
        _combine_globally(salted_groups), ["digest", "salt", "variant"], "left"
    )
    return groups.select("*", posexplode("members").alias("place", "doc_id")).select(
        "doc_id",
        coalesce("keep_id", "salt_keep_id").alias("keep_id"),
        coalesce("group_size", "salt_size").alias("group_size"),
        expr("place = 0 AND wins_salt AND coalesce(wins_group, true)").alias("kept"),
        "digest",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, num_salts: int = NUM_SALTS) -> DataFrame:
    """Return the rows kept by ``find_duplicate_groups``, with all their original columns."""
    return anti_join_and_deduplicate(
        docs, find_duplicate_groups(docs, num_salts).filter("NOT doc_id <=> keep_id")
    )


def _combine_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to one row per distinct text, with its ids in descending order in ``members``."""
    for batch in split_text_batches(batches, _LOCAL_BATCH_BYTES):
        encoded = batch["text"].dictionary_encode()
        ranked = pa.record_batch({"group": encoded.indices, "doc_id": batch["doc_id"]})
        ranked = ranked.sort_by([("group", "ascending"), ("doc_id", "descending")])
        ids = ranked["doc_id"]
        offsets = find_run_offsets(ranked["group"].to_numpy())
        yield pa.record_batch(
            {
                "doc_id": ids.take(offsets[:-1]),
                "text": encoded.dictionary,
                "members": build_list_column(ids, offsets),
            }
        )


def _find_multi_salt_groups(salted_texts: DataFrame) -> DataFrame:
    """Return the (digest, salt) groups whose digest spans multiple salts. Only their texts need a second shuffle."""
    salt_count = count("*").over(Window.partitionBy("digest"))
    return (
        salted_texts.select("digest", "salt")
        .distinct()
        .withColumn("contested", salt_count > 1)
        .filter("contested")
    )


def _combine_salted(local_groups: DataFrame, multi_salt_groups: DataFrame) -> DataFrame:
    """Rank the per-batch representatives within each salt. ``variant`` distinguishes texts with colliding digests."""
    with_variants = local_groups.join(
        multi_salt_groups.hint("merge"), ["digest", "salt"], "left"
    ).withColumn(
        "variant",
        dense_rank().over(Window.partitionBy("digest", "salt").orderBy("text")),
    )
    window = _dedup_window("doc_id", "digest", "salt", "variant")
    is_representative = row_number().over(window) == 1
    return with_variants.select(
        "digest",
        "salt",
        "variant",
        "members",
        xxhash64("text").alias("text_hash"),
        F.max("doc_id").over(_with_unbounded_frame(window)).alias("salt_keep_id"),
        F.sum(size("members")).over(_with_unbounded_frame(window)).alias("salt_size"),
        is_representative.alias("wins_salt"),
        when(is_representative & col("contested"), col("text")).alias("text"),
    )


def _combine_globally(salted_groups: DataFrame) -> DataFrame:
    window = _dedup_window("salt_keep_id", "digest", "text")
    return salted_groups.filter("text IS NOT NULL").select(
        "digest",
        "salt",
        "variant",
        F.max("salt_keep_id").over(_with_unbounded_frame(window)).alias("keep_id"),
        F.sum("salt_size").over(_with_unbounded_frame(window)).alias("group_size"),
        (row_number().over(window) == 1).alias("wins_group"),
    )


def _dedup_window(id_column: str, *partition_columns: str) -> WindowSpec:
    return Window.partitionBy(*partition_columns).orderBy(desc_nulls_last(id_column))


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
