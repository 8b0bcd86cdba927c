"""Helpers for building small synthetic corpora, including edge-case rows."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "count",
    "digest",
    "salt",
    "text_hash",
    "score",
    "shard",
    "slot",
    "lane",
    "odd.name",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, duplicate rows and ids, extreme ids, control characters and long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (None, None),
        (None, generate_text(90, 60)),
        (None, generate_text(91, 60)),
        (903, generate_text(91, 60)),
        (904, generate_text(92, 60)),
        (904, generate_text(92, 60)),
        (905, generate_text(93, 60)),
        (905, generate_text(94, 60)),
        (-(2**63), "Éé ÉÉ nbsp \x00nul\x1f 漢字 🙂 İ ▁ MiXed " * 9),
        (2**63 - 1, "one"),
        (906, "x" * 3000),
        (907, "again " * 400),
        (908, generate_text(95, 120_000)),
    ]


def create_docs_df(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        num_partitions
    )
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def tokenize(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = True
) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())
