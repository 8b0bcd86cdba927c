from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import (
    collect_row_counts,
    apply_random_edits,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tickloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)


def shingles(text: str | None, size: int) -> frozenset:
    words = tokenize(text)
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(1, len(words) - size + 1))
        if words
    )


def links(shingle_sets, threshold_pct: int) -> list[tuple[int, int]]:
    pairs = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
    )
    return [
        (i, j)
        for i, j, overlap, total in pairs
        if overlap and 100 * overlap >= threshold_pct * (total - overlap)
    ]


def brute_force_clusters(rows, size: int, threshold_pct: int) -> Counter:
    shingle_sets, labels = [shingles(text, size) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in links(shingle_sets, threshold_pct):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    min_ids = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_ids.setdefault(label, doc_id)
    return Counter(
        (row[0], len(shingle_set), min_ids.get(label))
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    )


@pytest.fixture(scope="module")
def rows():
    """Return near duplicates around the threshold, a transitive chain, and pairs at and just below the threshold."""
    near_duplicates = [
        (i, apply_random_edits(generate_text(1, 150), i, i % 5))
        for i in range(1, 90)
        if i % 5
    ]
    words = generate_text(2, 200).split()
    chain = [(150 - i, " ".join(words[4 * i : 4 * i + 100])) for i in range(7)]
    prefix_specs = [(3, 102), (3, 92), (4, 102), (4, 91)]
    boundary_rows = [
        (200 + i, " ".join(generate_text(seed, 102).split()[:size]))
        for i, (seed, size) in enumerate(prefix_specs)
    ]
    return (
        near_duplicates
        + chain
        + boundary_rows
        + make_edge_case_rows()
        + [(300, "ONE"), (301, "one two"), (302, "One\n two")]
    )


def test_clusters_match_brute_force(spark, rows):
    clusters = cluster_near_duplicates(create_docs_df(spark, rows), 3, 90, tile_nodes=8)
    assert collect_row_counts(
        clusters, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(rows, 3, 90)


def test_clusters_match_brute_force_with_small_vocabulary(spark):
    rows = [(i, generate_text(i, 6 + i % 9, vocabulary=20)) for i in range(250)]
    clusters = cluster_near_duplicates(
        create_docs_df(spark, rows), 1, 70, tile_nodes=16
    )
    assert collect_row_counts(
        clusters, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(rows, 1, 70)


@pytest.mark.parametrize("orders", [1, 4])
def test_candidate_filters_have_no_false_negatives(spark, rows, orders):
    texts = list({shingles(text, 5): text for _, text in rows}.values())
    result = find_similar_pairs(
        create_docs_df(spark, list(enumerate(texts))), orders=orders, tile_nodes=8
    )
    doc_ids = {row.node: row.doc_id for row in result.members.collect()}
    pairs = sorted(
        tuple(sorted((doc_ids[row.node], doc_ids[row.other])))
        for row in result.links.collect()
    )
    assert len(pairs) > 100
    assert pairs == links([shingles(text, 5) for text in texts], 80)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (5, apply_random_edits(text, 1, 1)),
        (7, other_text),
        (8, None),
        (9, ""),
    ]
    docs = create_docs_df(spark, [*expected, expected[0], (7, text), (None, text)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_docs_df(spark, [])).count() == 0
