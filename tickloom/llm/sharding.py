"""Two-pass random shuffle of a corpus into shards, using only DataFrame functions.

The first pass assigns rows to small buckets by a seeded hash. The second applies a Fisher-Yates shuffle to
each bucket and writes it. Concatenated, the buckets form a uniformly random permutation of all rows, which
is split into shards whose row counts differ by at most one. Rows are sent over the network once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    expr,
    first,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tickloom.llm.storage import shuffles_released
from tickloom.plans.reuse import materialize
from tickloom.plans.skew import KeySizes, join_lookup

# Every swap copies an immutable array, so buckets are limited by row count as well as by bytes.
BUCKET_ROWS = 128
BUCKET_BYTES = 4 << 20
FILE_BYTES = 32 << 20

_DUPLICATE_BATCH_SIZE = 10_000
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
    bucket_bytes: int = BUCKET_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Shuffle the rows into ``num_shards`` Parquet partitions under the new directory ``path`` and read them back.

    The order depends only on the rows and these arguments, not on input partitioning. Rows are written unchanged:
    nulls are preserved, and each duplicate gets its own slot. With fewer rows than shards, some
    shards are empty.

    Args:
        bucket_rows, bucket_bytes: upper bounds on the average bucket size.
        file_bytes: approximate number of bytes written per task.

    Returns:
        ``shard``, ``slot`` (the contiguous, 0-based position in the shard) and ``record``, a struct of all columns.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # Serialize to JSON so that records of any schema can be sized, hashed and compared.
    record_json = to_json("record", _LOSSLESS_JSON_OPTIONS)
    records = docs.select(struct("*").alias("record")).withColumn(
        "draw", xxhash64(lit(seed), record_json)
    )
    shuffle_keys = materialize(
        records.select("draw", octet_length(record_json).alias("bytes"))
    )
    num_rows, total_bytes = shuffle_keys.selectExpr(
        "count(*)", "coalesce(sum(bytes), 0)"
    ).first()
    num_buckets = max(
        1, math.ceil(num_rows / bucket_rows), math.ceil(total_bytes / bucket_bytes)
    )
    num_files = max(num_shards, math.ceil(total_bytes / file_bytes))

    skewed_keys = KeySizes.count(shuffle_keys, ["draw"], above=bucket_rows)
    if skewed_keys.largest > bucket_rows:
        records = shuffle_keys = _salt_skewed_duplicates(
            records, skewed_keys, record_json
        )
    bucket = pmod("draw", lit(num_buckets)).alias("bucket")
    bucket_layout = (
        _compute_bucket_offsets(shuffle_keys.groupBy(bucket).count(), num_files)
        .repartition(num_files, "bucket")
        .withColumn(
            "permutation", fisher_yates(col("count"), xxhash64(lit(seed), "bucket"))
        )
    )

    bucket_row_number = row_number().over(Window.partitionBy("bucket").orderBy("draw"))
    sharded = (
        records.select("*", bucket)
        .repartition(num_files, "bucket")
        .withColumn("arrival", bucket_row_number)
        .join(bucket_layout.hint("merge"), "bucket")
        .selectExpr("record", "start + element_at(permutation, arrival) AS position")
        .withColumn(
            "shard", expr(f"int(position * {num_shards} div {max(num_rows, 1)})")
        )
        .selectExpr(
            "shard",
            f"position - (shard * {num_rows}L + {num_shards - 1}) div {num_shards} AS slot",
            "record",
        )
    )
    with shuffles_released(docs.sparkSession):
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path, compression="zstd")
    return (
        docs.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .select(sharded.columns)
    )


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return a uniformly random permutation of 0 to ``size`` - 1 using the inside-out Fisher-Yates shuffle.

    Step ``i`` picks a random index ``j <= i``, moves the element at ``j`` to the end and replaces it with ``i``.
    """

    def shuffle_step(acc: Column, i: Column) -> Column:
        j = pmod(xxhash64(seed, i), i + 1).cast("int")
        return concat(
            F.slice(acc, 1, j), array(i), F.slice(acc, j + 2, i), F.slice(acc, j + 1, 1)
        )

    return aggregate(
        sequence(lit(0), size.cast("int") - 1), array().cast("array<int>"), shuffle_step
    )


def _compute_bucket_offsets(counts: DataFrame, num_files: int) -> DataFrame:
    """Compute each bucket's global ``start`` offset with a two-level prefix sum."""
    # Match Spark's hash partitioning so that each task's buckets are contiguous.
    counts = materialize(
        counts.withColumn("file", pmod(F.hash("bucket"), lit(num_files)))
    )
    file_offsets = (
        counts.groupBy("file")
        .agg(F.sum("count").alias("in_file"))
        .selectExpr("file", "sum(in_file) OVER (ORDER BY file) - in_file AS file_start")
    )
    return counts.join(file_offsets, "file").selectExpr(
        "bucket",
        "count",
        "file_start + sum(count) OVER (PARTITION BY file ORDER BY bucket) - count AS start",
    )


def _salt_skewed_duplicates(
    records: DataFrame, skewed_keys: KeySizes, record_json: Column
) -> DataFrame:
    """Salt the shuffle key (``draw``) of heavily duplicated rows so they don't overflow a single bucket."""
    with_counts = join_lookup(records, skewed_keys.rows, ["draw"], "left", size="count")
    # Count duplicates map-side, then regenerate them in two explode stages so no single task processes them all.
    salted = (
        with_counts.filter("count IS NOT NULL")
        .groupBy("draw", record_json)
        .agg(first("record").alias("record"), count("*").alias("copies"))
        .selectExpr(
            "record",
            "draw",
            "copies",
            f"explode(sequence(0, copies - 1, {_DUPLICATE_BATCH_SIZE})) AS first",
        )
        .repartition("draw", "first")
        .selectExpr(
            "record",
            "draw",
            f"explode(sequence(first, least(first + {_DUPLICATE_BATCH_SIZE}, copies) - 1)) AS copy",
        )
        .selectExpr("record", "xxhash64(draw, copy) AS draw")
    )
    return (
        with_counts.filter("count IS NULL").select("record", "draw").unionByName(salted)
    )
