"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    explode_outer,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.llm.corpus import ROW_KEY, clean_text, anti_join_on_row_key
from tickloom.llm.positional_index import PositionalIndex, extract_terms
from tickloom.llm.storage import materialize
from tickloom.plans.skew import join_lookup
from tickloom.sources.files import work_folder

WINDOW_WORDS = 13
THRESHOLD_PERCENT = 5

_ITEM_BUCKETS = 16


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = THRESHOLD_PERCENT,
) -> DataFrame:
    """Build a temporary index of ``docs``, run ``compute_indexed_overlap`` on it, then drop the index."""
    with work_folder(docs.sparkSession, "postings") as temp_folder:
        index = PositionalIndex.build(docs, (temp_folder / "index").path)
        return materialize(
            compute_indexed_overlap(index, benchmark, window, threshold_percent)
        )


def compute_indexed_overlap(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = THRESHOLD_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Compute each document's n-gram overlap with ``benchmark`` (item_id, text).

    A word is a hit if it is part of a match for ``window`` consecutive words of an item, or for an entire shorter
    item. Null text has no words and never matches. Every document row gets a result, regardless of its id.
    Item ids are deduplicated; items with a null id count towards hits but are not listed.

    Returns:
        doc_id, text_hash, n_words, n_hit, ``items`` (the matched item ids as sorted strings) and ``contaminated``,
        which is true if there are hits and they make up at least ``threshold_percent`` of the words.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    ngrams = materialize(_build_benchmark_ngrams(benchmark, window))
    matches = materialize(index.search(ngrams, slop))
    hits = (
        join_lookup(matches, ngrams.select("phrase_id", "items"), ["phrase_id"])
        .select(
            "segment",
            "first_word",
            "start",
            "end",
            explode_outer("items").alias("item"),
        )
        .groupBy("segment", "first_word")
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            collect_set("item").alias("items"),
        )
        .select(
            "segment",
            "first_word",
            _count_covered_words(col("spans")).alias("n_hit"),
            "items",
        )
    )
    return (
        index.documents()
        .join(hits, ["segment", "first_word"], "left")
        .selectExpr(
            *ROW_KEY,
            "n_words",
            "zeroifnull(n_hit) AS n_hit",
            "sort_array(coalesce(items, array())) AS items",
        )
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop contaminated documents and return the remaining rows unchanged."""
    return anti_join_on_row_key(
        docs,
        compute_benchmark_overlap(docs, benchmark, window, threshold_percent).filter(
            "contaminated"
        ),
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct n-gram with its item ids. The ids are hash-bucketed to split very common n-grams."""
    ngrams_expr = f"transform(sequence(1, greatest(1, size(words) - {window - 1})), i -> slice(words, i, {window}))"
    return (
        benchmark.select(
            col("item_id").cast("string"), extract_terms(clean_text()).alias("words")
        )
        .selectExpr("item_id", f"explode({ngrams_expr}) AS terms")
        .groupBy("terms", pmod(xxhash64("item_id"), lit(_ITEM_BUCKETS)))
        .agg(collect_set("item_id").alias("items"))
        .select(monotonically_increasing_id().alias("phrase_id"), "terms", "items")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        covered = acc["covered"] + max_end - greatest(acc["reach"], span["start"])
        return struct(covered.alias("covered"), max_end.alias("reach"))

    return aggregate(
        sort_array(spans), expr("struct(0L AS covered, 0L AS reach)"), add_span
    )["covered"]
