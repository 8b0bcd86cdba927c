"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The model is trained on a bounded sample of labelled documents. L1 regularization keeps the weights sparse
enough to serialize with each task, so scoring a corpus takes one pass and no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, explode, lit, xxhash64

from tickloom.llm import arrays
from tickloom.llm.corpus import clean_text, select_texts
from tickloom.llm.ftrl import FtrlLearner, FtrlSettings, sigmoid
from tickloom.llm.hashing import chain, range_hashes
from tickloom.llm.words import LETTERS_AND_DIGITS, Words

MAX_EXAMPLES = 20_000
THRESHOLD = 0.3

# Each word is also truncated to these byte lengths, so learned weights generalize to its inflections.
_STEM_BYTES = (4, 6)
_FEATURE_FILTER_SIZE = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: ascending ``features`` hashes and their ``weights``, limited by the learner's table size."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, column: str = "text") -> Column:
        """Return the probability that each text as a whole is toxic. Null or empty text uses only the intercept."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = arrays.split_text_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [[], *(self.probabilities(chunk["text"]) for chunk in chunks)]
                )
            )

        return toxicity(clean_text(column))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = Words.split(texts, LETTERS_AND_DIGITS)
        hashes = _hash_features(words).ravel()
        feature_filter = np.zeros(_FEATURE_FILTER_SIZE, bool)
        feature_filter[self.features % _FEATURE_FILTER_SIZE] = True
        candidates = np.flatnonzero(
            feature_filter.take(hashes.view(np.int64) & (_FEATURE_FILTER_SIZE - 1))
        )
        feature_indices = np.searchsorted(self.features, hashes[candidates])
        is_known = (
            self.features.take(feature_indices, mode="clip") == hashes[candidates]
        )
        row_indices = (
            np.searchsorted(words.bounds, candidates[is_known] % len(words), "right")
            - 1
        )
        row_indices, feature_indices = np.divmod(
            arrays.distinct(
                row_indices * len(self.features) + feature_indices[is_known]
            ),
            len(self.features),
        )
        return sigmoid(
            self.intercept
            + np.bincount(row_indices, self.weights[feature_indices], len(texts))
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 2,
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Null labels and null IDs are ignored. A document with multiple labels is toxic if any label is 1. Rows that
    share an ID are deduplicated to the lexicographically greatest text. With no examples, the model predicts
    the prior from ``settings`` for every text. The model does not depend on the input partitioning.

    Args:
        max_examples: Maximum number of training documents, sampled by ID hash. Online learning is
            sequential, so all examples are processed in a single task.
    """
    texts_df = select_texts(docs)
    sampled_labels_df = (
        labels.selectExpr("CAST(doc_id AS LONG)", "try_cast(toxic AS INT) AS toxic")
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples_df = (
        texts_df.join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .coalesce(1)
        .withColumn("epoch", explode(lit(list(range(epochs)))))
        .sortWithinPartitions("epoch", xxhash64("epoch", "doc_id"))
    )
    fit = partial(_fit_partition, settings=settings)
    model_rows = examples_df.mapInArrow(
        fit, "features binary, weights binary, intercept double"
    ).collect()
    # Spark does not start a Python task for an empty sample.
    features, weights, intercept = (
        model_rows[0] if model_rows else (b"", b"", settings.first_intercept)
    )
    return ToxicityModel(
        np.frombuffer(features, np.uint64),
        np.frombuffer(weights, np.float32),
        intercept,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score() < threshold)


def _hash_features(words: Words) -> np.ndarray:
    """Return a matrix with one column per word, holding the hashes of the features that start at that word.

    The features are the unigram, its stems, the bigram, the trigram and the 1-skip bigram. An n-gram that would
    extend past the end of its text falls back to the unigram.
    """
    first = words.hashes()
    second = np.roll(first, -1)
    third = np.roll(first, -2)
    n_following = np.repeat(words.bounds[1:], words.counts) - np.arange(len(words)) - 1
    bigram = chain(first, second)
    ngrams = [(bigram, 1), (chain(bigram, third), 2), (chain(~first, third), 2)]
    stems = [
        ~range_hashes(
            words.data, words.starts, np.minimum(words.ends - words.starts, n)
        )
        for n in _STEM_BYTES
    ]
    return np.stack(
        [
            first,
            *stems,
            *(
                np.where(n_following >= lookahead, ngram, first)
                for ngram, lookahead in ngrams
            ),
        ]
    )


def _fit_partition(
    batches: Iterator[pa.RecordBatch], settings: FtrlSettings
) -> Iterator[pa.RecordBatch]:
    learner = FtrlLearner(settings)
    for batch in arrays.split_text_batches(batches):
        words = Words.split(batch["text"], LETTERS_AND_DIGITS)
        for doc_features, label in zip(
            np.hsplit(_hash_features(words), words.bounds[1:-1]),
            batch["toxic"].to_pylist(),
        ):
            learner.learn(arrays.distinct(doc_features.ravel()), label)
    features, weights = learner.sparse_weights()
    yield pa.record_batch(
        {
            "features": [features.tobytes()],
            "weights": [weights.tobytes()],
            "intercept": [learner.intercept],
        }
    )
