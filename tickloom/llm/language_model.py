"""Text scoring with a class-factored log-bilinear language model.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The neural model
predicts a token's symbol (word class) from the previous two tokens. The most frequent words each have their own
symbol. Other frequent words are bucketed by suffix, and all rare and unknown words share a single symbol. Within
a symbol, a word's probability is proportional to its corpus count plus 0.5, with all unknown words treated as
one word. The probabilities therefore sum to one in every context, regardless of vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import log10
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from tickloom.llm import arrays
from tickloom.llm.corpus import select_texts
from tickloom.llm.hashing import range_hashes
from tickloom.llm.log_bilinear import LogBilinear, NceTrainer
from tickloom.llm.storage import materialize
from tickloom.llm.words import Words

SYMBOL_WORDS = 1534
FREQUENT_WORDS = 1 << 18

_SMOOTHING = 0.5
_SUFFIX_BUCKETS = 512
_END = 0
_RARE = 1
_FIRST_ENDING = 2
_FIRST_WORD = 2 + _SUFFIX_BUCKETS
# Frequent words are selected from a histogram of the counts to avoid sorting the vocabulary.
_BANDS_PER_DOUBLING = 16
_COUNT_BATCH_BYTES = 8 << 20
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, log_symbols double, rare array<binary>"


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words in rank order, stored as fixed-size hashes. Only these words are shipped to tasks.

    Attributes:
        counts: the word counts, followed by a zero sentinel for words outside the lexicon.
        masses: the sum of smoothed counts for each symbol.
    """

    hashes: pd.Index
    counts: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(
        cls,
        frequent_counts: DataFrame,
        num_end_tokens: int,
        total_mass: float,
        symbol_words: int,
    ) -> Self:
        """Build a lexicon from ``frequent_counts``, which must be small enough to collect to the driver."""
        features = frequent_counts.where("length(word) > 0").mapInArrow(
            _extract_word_features, "hash long, ending long, count long"
        )
        table = features.toArrow().sort_by(
            [("count", "descending"), ("hash", "ascending")]
        )
        hashes, suffixes, counts = (column.to_numpy() for column in table.columns)
        ranks = np.arange(len(counts))
        symbols = np.where(ranks < symbol_words, _FIRST_WORD + ranks, suffixes)
        masses = np.bincount(
            symbols, counts + _SMOOTHING, _FIRST_WORD + symbol_words
        ).astype(float)
        masses[_END] = num_end_tokens + _SMOOTHING
        masses[_RARE] = max(total_mass - masses.sum(), _SMOOTHING)
        return cls(pd.Index(hashes), np.append(counts, 0), masses)

    def read(self, texts: pa.Array) -> "_Tokens":
        words = Words.split(texts)
        ranks = self.hashes.get_indexer(words.hashes().view(np.int64))
        has_own_symbol = (ranks >= 0) & (_FIRST_WORD + ranks < len(self.masses))
        # Rare words use their suffix symbol as context, since the suffix is still informative.
        context_symbols = np.where(
            has_own_symbol,
            _FIRST_WORD + ranks,
            _suffix_symbols(words.data, words.starts, words.ends),
        )
        text_ends = words.bounds[1:]
        lag1 = np.roll(np.insert(context_symbols, text_ends, _END), 1)
        lag2 = np.where(lag1 == _END, _END, np.roll(lag1, 1))
        return _Tokens(
            words=words,
            is_rare=ranks < 0,
            symbols=np.insert(
                np.where(ranks < 0, _RARE, context_symbols), text_ends, _END
            ),
            history=np.stack([lag1, lag2]),
            counts=np.insert(self.counts[ranks], text_ends, int(self.masses[_END])),
        )


@dataclass(frozen=True)
class _Tokens:
    """A tokenized batch. ``is_rare`` has one entry per word; the other arrays also include each text's end token."""

    words: Words
    is_rare: np.ndarray
    symbols: np.ndarray
    history: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds the count of every training token, with the empty word as the end token."""

    counts: DataFrame
    train_tokens: int
    total_mass: float
    lexicon: Lexicon
    network: LogBilinear

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of every row, regardless of id. A null text is treated as empty: only the end token.

        Frequent words are scored map-side. Only rare words are joined to the counts table.

        Returns:
            doc_id, n_tokens, n_known (tokens seen in training), train_tokens, and the log10 probability of the
            text under the smoothed unigram counts (``base_score``) and under the full model (``score``).
        """
        score_fn = partial(
            _score_batches,
            lexicon=self.lexicon,
            network=self.network,
            normalisers=self.network.log_normalisers(),
        )
        scored = select_texts(docs).mapInArrow(score_fn, _PARTIAL_SCORES_SCHEMA)
        partial_scores = materialize(
            scored.withColumn("row", monotonically_increasing_id())
        )
        rare_word_adjustments = (
            partial_scores.select("row", explode("rare").alias("word"))
            .join(self.counts.hint("merge"), "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_found"),
                F.sum(F.log10(col("count") / _SMOOTHING + 1)).alias("gain"),
            )
        )
        log_counts = col("log_counts") + zeroifnull("gain")
        return partial_scores.join(rare_word_adjustments, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("n_found")).alias("n_known"),
            lit(self.train_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log10(self.total_mass)).alias("base_score"),
            (log_counts + col("log_symbols")).alias("score"),
        )


def train(
    docs: DataFrame,
    dimensions: int = 16,
    merges: int = 3,
    frequent_words: int = FREQUENT_WORDS,
    symbol_words: int = SYMBOL_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in all rows and train the network for one epoch.

    The data is split into ``merges`` shards. For each shard, every task trains on its own partition and the parameters
    are averaged, weighted by token count. Unlike the counts, the network therefore depends slightly on partitioning.
    Duplicate rows count each time. With empty input, the end token and an unknown word are equally likely.

    Args:
        frequent_words: the maximum number of words shipped to tasks. Counts for all other words stay in a table.
        symbol_words: how many of the frequent words get their own embedding.
    """
    texts = select_texts(docs)
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "word binary, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    band = floor(_BANDS_PER_DOUBLING * log2("count"))
    agg_exprs = (
        "count(*) AS words",
        "sum(count) AS tokens",
        "sum(IF(length(word) = 0, count, 0)) AS ends",
    )
    histogram = sorted(
        counts.groupBy(band.alias("band")).agg(*map(expr, agg_exprs)).collect(),
        reverse=True,
    )
    vocab_size, num_tokens, num_end_tokens = (
        sum(row[name] for row in histogram) for name in ("words", "tokens", "ends")
    )
    total_mass = num_tokens + _SMOOTHING * (vocab_size + 1)
    cumulative_words = accumulate(row.words for row in histogram)
    cutoff_band = next(
        (
            row.band
            for row, num_words in zip(histogram, cumulative_words)
            if num_words > frequent_words
        ),
        -1,
    )
    lexicon = Lexicon.of(
        counts.where(band > cutoff_band), num_end_tokens, total_mass, symbol_words
    )
    network = LogBilinear.untrained(
        lexicon.masses / lexicon.masses.sum(), dimensions, seed
    )
    for shard_id in range(merges):
        shard = texts.where(pmod(xxhash64("doc_id"), lit(merges)) == shard_id)
        network = _train_and_average(shard, lexicon, network, [seed, shard_id])
    return LanguageModel(counts, num_tokens, total_mass, lexicon, network)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, _COUNT_BATCH_BYTES):
        yield pa.record_batch(
            Words.split(batch["text"]).spellings().value_counts().flatten(),
            ["word", "count"],
        )
        yield pa.record_batch({"word": [b""], "count": [len(batch)]})


def _extract_word_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["word"])
        hashes = range_hashes(data, offsets[:-1], np.diff(offsets)).view(np.int64)
        suffixes = _suffix_symbols(data, offsets[:-1], offsets[1:])
        yield pa.record_batch(
            {"hash": hashes, "ending": suffixes, "count": batch["count"]}
        )


def _suffix_symbols(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash the last two bytes of each word to a suffix symbol."""
    lengths = np.minimum(ends - starts, 2)
    return (
        _FIRST_ENDING
        + range_hashes(data, ends - lengths, lengths).view(np.int64) % _SUFFIX_BUCKETS
    )


def _train_and_average(
    shard: DataFrame, lexicon: Lexicon, network: LogBilinear, seed: list[int]
) -> LogBilinear:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = NceTrainer(network, [*seed, TaskContext.get().partitionId()])
        for batch in arrays.split_text_batches(batches):
            tokens = lexicon.read(batch["text"])
            trainer.learn(tokens.history, tokens.symbols)
        if trainer.tokens:
            values = trainer.model.parameters.ravel()
            weights = np.full(len(values), float(trainer.tokens))
            yield pa.record_batch(
                {"place": np.arange(len(values)), "value": values, "weight": weights}
            )

    averaged = (
        shard.select("text")
        .mapInArrow(train_partition, "place long, value float, weight double")
        .groupBy("place")
        .agg(expr("sum(value * weight) / sum(weight) AS value"))
        .toArrow()
    )
    parameters = network.parameters.copy()
    parameters.flat[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return LogBilinear(network.prior, parameters)


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    lexicon: Lexicon,
    network: LogBilinear,
    normalisers: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores for each text, treating all of its ``rare`` words as unknown."""
    for batch in arrays.split_text_batches(batches):
        tokens = lexicon.read(batch["text"])
        words = tokens.words
        sum_per_text = partial(
            np.add.reduceat, indices=words.bounds[:-1] + np.arange(len(batch))
        )
        symbol_log_probs = network.log_probabilities(
            tokens.history, tokens.symbols, normalisers
        ) / np.log(10)
        rare_indices = np.flatnonzero(tokens.is_rare)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": words.counts + 1,
                "n_known": sum_per_text(np.sign(tokens.counts)),
                "log_counts": sum_per_text(np.log10(tokens.counts + _SMOOTHING)),
                "log_symbols": sum_per_text(
                    symbol_log_probs - np.log10(lexicon.masses[tokens.symbols])
                ),
                "rare": arrays.build_list_column(
                    words.spellings().take(rare_indices),
                    np.searchsorted(rare_indices, words.bounds),
                ),
            }
        )
