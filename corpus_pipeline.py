"""Convert raw documents to training tokens: filter toxic text, deduplicate, decontaminate, then tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the dataset directory with the labels and the benchmark.
All but the last filter ``docs`` without changing its schema or values. Null text is treated as empty, ids may be
null or duplicated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import toxicity
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.piece_encoding import encode
from tickloom.llm.pieces import Vocabulary
from tickloom.llm.queries import read
from tickloom.llm.storage import materialize
from tickloom.session import get_or_create_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop documents it flags as toxic. With no labels, nothing is dropped."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per connected component of near duplicates (5-word shingle Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the benchmark."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's best SentencePiece segmentation, plus the next best for subword regularisation."""
    return encode(docs, Vocabulary.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(get_or_create_session("tickloom corpus pipeline"), args.dataset).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
