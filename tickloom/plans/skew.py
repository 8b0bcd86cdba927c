"""Key salting and skew-aware joins that keep partitions balanced when a hot key dominates the data."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tickloom.plans.reuse import materialize_with_metrics

ROWS_PER_LANE = 100_000
# Maximum number of hot keys to broadcast without first estimating their size in bytes.
MAX_HOT_KEYS = 250_000
# A join's hash table cannot spill, so shuffle hash joins are limited to this many lookup bytes per partition.
MAX_HASHED_BYTES = 64 << 20


@dataclass(frozen=True)
class KeySizes:
    """Row counts per key, stored in column ``size`` of ``rows``, along with their sum and maximum."""

    rows: DataFrame
    keys: Sequence[str]
    size: str
    total: int
    largest: int

    @classmethod
    def count(cls, df: DataFrame, keys: Sequence[str], above: int) -> Self:
        """Eagerly count rows per key, retaining only the keys with more than ``above`` rows."""
        sizes, metrics = materialize_with_metrics(
            df.groupBy(*keys).count(), f"count > {above}", **size_aggregates("count")
        )
        return cls(sizes, keys, "count", metrics["total"], metrics["largest"])


@dataclass(frozen=True)
class KeySalting:
    """Splits each hot key into salt buckets (lanes) of about ``per_lane`` rows. All other keys get salt 0."""

    sizes: KeySizes
    per_lane: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], rows_per_bucket: int) -> Self:
        return cls(KeySizes.count(df, keys, rows_per_bucket), rows_per_bucket)

    @property
    def has_hot_keys(self) -> bool:
        return self.sizes.largest > self.per_lane

    def counted(self, df: DataFrame) -> DataFrame:
        """Add a ``lanes`` column with the number of salt buckets for each row's key."""
        if not self.has_hot_keys:
            return df.withColumn("lanes", lit(1))
        keys, size_col = self.sizes.keys, self.sizes.size
        hot_keys = self.sizes.rows.filter(f"{size_col} > {self.per_lane}").selectExpr(
            *keys, f"{size_col} AS hot_{size_col}"
        )
        # Each hot key has more than per_lane rows, so the total row count bounds the number of hot keys.
        if self.sizes.total <= MAX_HOT_KEYS * self.per_lane:
            renamed_df = hot_keys.withColumnsRenamed(
                {key: f"hot_{key}" for key in keys}
            )
            join_condition = expr(" AND ".join(f"{key} <=> hot_{key}" for key in keys))
            joined_df = df.join(broadcast(renamed_df), join_condition, "left")
        else:
            joined_df = join_lookup(df, hot_keys, keys, "left", size=f"hot_{size_col}")
        return joined_df.selectExpr(
            *df.columns,
            f"coalesce(int(ceil(hot_{size_col} / {self.per_lane})), 1) AS lanes",
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add the salt column ``lane``. It is a hash of the row's values, so task retries are deterministic."""
        if not self.has_hot_keys:
            return df.withColumn("lane", lit(0))
        salt = pmod(xxhash64(*df.columns), "lanes").cast("int")
        return self.counted(df).withColumn("lane", salt).drop("lanes")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value (``lane``) of its key."""
        if not self.has_hot_keys:
            return df.withColumn("lane", lit(0))
        return (
            self.counted(df)
            .withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
            .drop("lanes")
        )


def size_aggregates(size: str) -> dict[str, Column]:
    """Return the aggregate expressions that ``KeySizes`` needs over a column of group sizes."""
    return {
        "total": expr(f"coalesce(sum({size}), 0)"),
        "largest": expr(f"coalesce(max({size}), 0)"),
    }


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
    unique: bool = False,
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup`` that has few rows per key.

    The lookup is materialized eagerly and its size estimated. If it fits within
    ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and ``df`` is not shuffled.
    Otherwise both sides are shuffled, with hot keys salted.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        size: a lookup column holding each key's row count in ``df``, which avoids a separate count.
        unique: whether the lookup has one row per key, and so is evenly distributed. If its partitions are small,
            a shuffle hash join is used, which avoids sorting ``df``.
    """
    lookup, metrics = materialize_with_metrics(
        lookup,
        weight=estimate_total_bytes(lookup),
        **(size_aggregates(size) if size else {}),
    )
    if fits_broadcast(df.sparkSession, metrics["weight"]):
        return df.join(broadcast(lookup), list(keys), how)
    if size:
        sizes = KeySizes(lookup, keys, size, metrics["total"], metrics["largest"])
    else:
        sizes = KeySizes.count(df, keys, ROWS_PER_LANE)
    # A join streams its rows, so salt buckets can grow until there are few enough hot keys to broadcast.
    salting = KeySalting(sizes, max(ROWS_PER_LANE, sizes.total // MAX_HOT_KEYS + 1))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_hint = (
        "shuffle_hash"
        if unique and metrics["weight"] <= num_partitions * MAX_HASHED_BYTES
        else "merge"
    )
    return (
        salting.scatter(df)
        .join(salting.replicate(lookup).hint(join_hint), [*keys, "lane"], how)
        .drop("lane")
    )


def estimate_total_bytes(df: DataFrame, where: str = "true") -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    return expr(f"coalesce(sum(IF({where}, {_row_bytes_sql(df.schema)}, 0)), 0)")


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes is within the session's broadcast threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return size <= int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression that estimates the in-memory size of a row in bytes."""
    return " + ".join(
        [
            "8L",
            *(
                _value_bytes_sql(f"{prefix}`{field.name}`", field.dataType)
                for field in schema
            ),
        ]
    )


def _value_bytes_sql(column: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            return f"16 + coalesce(octet_length({column}), 0)"
        case ArrayType(elementType=NumericType()):
            return f"24 + 8L * coalesce(array_size({column}), 0)"
        case ArrayType(elementType=element):
            return f"24 + coalesce(aggregate({column}, 0L, (n, item) -> n + {_value_bytes_sql('item', element)}), 0)"
        case StructType():
            return _row_bytes_sql(data_type, f"{column}.")
        case _:
            return "8"
