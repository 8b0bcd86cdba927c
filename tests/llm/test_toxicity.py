import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_row_counts,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)
from tickloom.llm import toxicity
from tickloom.llm.ftrl import FtrlLearner, FtrlSettings


def made_up_text(doc_id: int) -> str:
    """Generate text with a toxic unigram, bigram or skip-gram for 3 in 8 ids. Clean texts recombine the n-gram words."""
    phrases = [
        "GRUMBLEWORT!",
        "sour plum",
        f"go x{doc_id} away",
        "plum sour",
        "away go",
        "sour go",
        "plum away",
        "",
    ]
    return f"{generate_text(doc_id, 15, 200)} {phrases[doc_id % 8]} {generate_text(doc_id + 10**6, 15, 200)}"


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training():
    labels = [(i, int(i % 8 < 3)) for i in range(1000, 3400)] + [
        (None, 1),
        (900, None),
        (901, 0),
        (901, 0),
        (902, 7),
    ]
    return [
        (i, made_up_text(i)) for i in range(1000, 3400)
    ] + make_edge_case_rows(), labels


@pytest.fixture(scope="module")
def model(spark, training):
    return toxicity.train(
        create_docs_df(spark, training[0]), create_labels_df(spark, training[1])
    )


def test_sparse_model_classifies_held_out_texts(spark, model):
    held_out = create_docs_df(spark, [(i, made_up_text(i)) for i in range(400)])
    assert set(collect_row_counts(toxicity.drop_toxic(held_out, model), "doc_id")) == {
        (i,) for i in range(400) if i % 8 >= 3
    }
    assert len(model.features) < 200


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    docs = create_docs_df(
        spark,
        [
            *make_edge_case_rows(),
            (1, generate_text(1, 100_000) + " grumblewort"),
            (2, "sour"),
            (3, "plum"),
        ],
        1,
    )
    clean_docs = toxicity.drop_toxic(docs, model)
    assert clean_docs.dtypes == docs.dtypes
    assert collect_row_counts(clean_docs, "doc_id", "text") == Counter(
        [*make_edge_case_rows(), (2, "sour"), (3, "plum")]
    )


def test_sampling_and_training_are_independent_of_partitioning(spark, training):
    rows, labels = training
    model_a = toxicity.train(
        create_docs_df(spark, rows, 1),
        create_labels_df(spark, labels),
        max_examples=500,
    )
    model_b = toxicity.train(
        create_docs_df(spark, rows[::-1], 4),
        create_labels_df(spark, labels[::-1]),
        max_examples=500,
    )
    assert len(model_a.features) and np.array_equal(model_a.features, model_b.features)
    assert np.array_equal(model_a.weights, model_b.weights)


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_scores_default_to_prior_without_labels(spark, rows):
    docs = create_docs_df(spark, rows)
    scores = docs.select(toxicity.train(docs, create_labels_df(spark, [])).score())
    assert [row[0] for row in scores.collect()] == pytest.approx([0.1] * len(rows))


def test_ftrl_updates_match_reference_implementation():
    settings = FtrlSettings(alpha=0.5, beta=1, l1=1, l1_growth=0, l2=0.1, table_bits=8)
    learner = FtrlLearner(settings)
    rng = random.Random(1)
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 1
            else -(z[i] - math.copysign(1, z[i])) / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for _ in range(400):
        features = rng.sample(range(1, 30), 5)
        label = int(min(features) < 4)
        gradient = (
            1 / (1 + math.exp(-learner.intercept - sum(map(compute_weight, features))))
            - label
        )
        for i in features:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
        learner.learn(np.array(features, np.uint64), label)
    actual = dict(zip(*(array.tolist() for array in learner.sparse_weights())))
    assert actual == pytest.approx(
        {i: compute_weight(i) for i in list(z) if compute_weight(i)}, abs=1e-3
    )
