"""Predefined queries that run the corpus operators on a dataset directory, reporting long outputs as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower

from tickloom.llm import language_model, toxicity
from tickloom.llm.decontamination import compute_benchmark_overlap
from tickloom.llm.exact_dedup import find_duplicate_groups
from tickloom.llm.jaccard_join import cluster_near_duplicates
from tickloom.llm.piece_encoding import encode
from tickloom.llm.pieces import Vocabulary
from tickloom.llm.sharding import write_shards
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.suffix_dedup import remove_duplicate_bytes
from tickloom.llm.warc import WebArchive
from tickloom.queries.dataset import AS_OF
from tickloom.sources.files import create_temp_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 80% of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    scores = language_model.train(docs.filter(~held_out)).score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's top four SentencePiece segmentations and whether the best one round-trips."""
    return encode(read(spark, data_dir, "documents"), Vocabulary.load(model_path))


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 90% Jaccard similarity on 3-word shingles."""
    clusters = cluster_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=3, percent=90
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, flagging 5% overlap or more as contaminated."""
    return compute_benchmark_overlap(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical record of its exact-duplicate group: the one with the largest id."""
    groups = find_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards and read them back. Shard row counts differ by at most one."""
    sharded = write_shards(
        read(spark, data_dir, "documents"),
        (create_temp_dir(spark, "shards") / "corpus").path,
        8,
    )
    return sharded.selectExpr(
        "record.doc_id",
        "coalesce(octet_length(record.text), 0) + 1L AS size",
        "crc32(coalesce(record.text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels of 75% of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = toxicity.train(docs, read(spark, data_dir, "labels").filter(~held_out))
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and read them back through the capture index."""
    pages = read(spark, data_dir, "pages")
    records = WebArchive.write(
        pages, create_temp_dir(spark, "archive").path, AS_OF
    ).fetch(pages)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once and summarize the result per document."""
    deduplicated = remove_repeated_passages(
        read(spark, data_dir, "documents"), window=35
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize the result per document."""
    deduplicated = remove_duplicate_bytes(read(spark, data_dir, "documents"), length=50)
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
