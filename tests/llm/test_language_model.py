import random
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import create_docs_df, make_edge_case_rows, tokenize
from tickloom.llm import language_model
from tickloom.llm.log_bilinear import LogBilinear


def generate_markov_text(seed: int) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    state = seed % 20
    words = []
    for _ in range(300):
        words.append(f"C{(state := (3 * state + rng.randrange(2)) % 20)}")
    return " ".join(words)


TRAINING_ROWS = [
    (i, generate_markov_text(i)) for i in range(400)
] + make_edge_case_rows()


@pytest.fixture(scope="module")
def model(spark):
    return language_model.train(
        create_docs_df(spark, TRAINING_ROWS, 2), frequent_words=300, symbol_words=40
    )


def test_counts_and_base_scores_match_brute_force(spark, model):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*tokenize(text), ""]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = [*make_edge_case_rows(), (1, "never seen NEVER w17 c3")]
    expected = []
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*tokenize(text), ""]]
        expected.append(
            (
                doc_id or 0,
                len(freqs),
                sum(c > 0 for c in freqs),
                sum(log10((c + 0.5) / smoothed_total) for c in freqs),
            )
        )
    scored = model.score(create_docs_df(spark, rows)).collect()
    actual = [
        (row.doc_id or 0, row.n_tokens, row.n_known, row.base_score) for row in scored
    ]
    assert sorted(actual) == [pytest.approx(row, rel=1e-9) for row in sorted(expected)]
    assert all(
        row.train_tokens == counts.total() and -np.inf < row.score < 0 for row in scored
    )


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(spark, model):
    text = generate_markov_text(10_001)
    docs = create_docs_df(spark, [(1, text), (2, " ".join(text.split()[::-1]))])
    original_row, reversed_row = model.score(docs).sort("doc_id").collect()
    assert original_row.score > 0.5 * original_row.base_score
    assert original_row.score > 0.5 * reversed_row.score


def test_next_token_probabilities_sum_to_one(model):
    counts = {
        bytes(row.word).decode(): row["count"] for row in model.counts.collect()
    } | {"unseen": 0}
    tokens = model.lexicon.read(pa.array([f"c1 c3 {word}" for word in counts]))
    third_token_indices = tokens.words.bounds[:-1] + np.arange(len(counts)) + 2
    history = tokens.history[:, third_token_indices]
    symbols = tokens.symbols[third_token_indices]
    p_symbol = np.exp(
        model.network.log_probabilities(
            history, symbols, model.network.log_normalisers()
        )
    )
    p_word_given_symbol = (
        np.array(list(counts.values())) + 0.5
    ) / model.lexicon.masses[symbols]
    assert p_symbol @ p_word_given_symbol == pytest.approx(1, abs=1e-5)


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    prior = np.full(5, 0.2)
    parameters = rng.normal(0, 0.5, (16, 3))
    history, symbols, noise = (
        rng.integers(5, size=size) for size in [(2, 8), 8, (2, 3)]
    )

    def loss(values: np.ndarray) -> float:
        contexts, targets, positions = LogBilinear(prior, values).parts()
        logits = sum(
            contexts[row] @ position for row, position in zip(history, positions)
        ) @ targets.T - np.log(3)
        return sum(
            np.logaddexp(0, [-scores[symbols[t]], *scores[noise[t // 4]]]).sum()
            for t, scores in enumerate(logits)
        )

    gradient = LogBilinear(prior, parameters).nce_gradient(history, symbols, noise)
    for index in product(range(16), range(3)):
        delta = np.zeros_like(parameters)
        delta[index] = 1e-6
        assert gradient[index] == pytest.approx(
            (loss(parameters + delta) - loss(parameters - delta)) / 2e-6, abs=1e-5
        )


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    model = language_model.train(create_docs_df(spark, []), merges=1, symbol_words=2)
    row = model.score(create_docs_df(spark, [(1, "a b")])).first()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0, 3 * log10(0.5)), abs=1e-6)
    assert model.score(create_docs_df(spark, [])).count() == 0
