"""Helpers for normalising input documents and joining operator results back to the source rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from tickloom.plans.skew import join_lookup

# Ids may be null or duplicated, so rows use a composite key of id and text hash.
ROW_KEY = ["doc_id", "text_hash"]
ROW_KEY_SCHEMA = "doc_id long, text_hash long"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def clean_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), clean_text().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select(
        "doc_id", xxhash64("text").alias("text_hash"), "text"
    )


def join_on_row_key(df: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``df`` to ``results`` on ``ROW_KEY`` (null-safe). ``results`` must have at most one row per key."""
    renamed_results = results.withColumnsRenamed(
        {key: f"found_{key}" for key in ROW_KEY}
    )
    join_condition = [col(key).eqNullSafe(col(f"found_{key}")) for key in ROW_KEY]
    # Avoid broadcasting either side: compressed size is a poor estimate of the in-memory size of text and arrays.
    return df.join(renamed_results.hint("merge"), join_condition, "left").drop(
        *(f"found_{key}" for key in ROW_KEY)
    )


def anti_join_on_row_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``ROW_KEY`` is not in ``excluded_keys``."""
    return join_lookup(
        _nest_with_key(docs), _distinct_keys(excluded_keys), ["key"], "left_anti"
    ).select("row.*")


def anti_join_and_deduplicate(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Like ``anti_join_on_row_key``, but keep the first row per ``ROW_KEY``, ordered by the other columns as JSON."""
    tie_breaker = to_json(col("row").withField("text", isnull("row.text")))
    # Each task shuffles only its first row per key, and the join reuses this shuffle.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tie_breaker))
    deduplicated = (
        _nest_with_key(docs).withColumn("place", row_number).filter("place = 1")
    )
    return deduplicated.join(_distinct_keys(excluded_keys), "key", "left_anti").select(
        "row.*"
    )


def _nest_with_key(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside ``key`` to avoid name collisions with helper columns."""
    key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(clean_text()).alias("text_hash"),
    )
    return docs.select(key.alias("key"), struct("*").alias("row"))


def _distinct_keys(df: DataFrame) -> DataFrame:
    return df.select(struct(*ROW_KEY).alias("key")).distinct()
