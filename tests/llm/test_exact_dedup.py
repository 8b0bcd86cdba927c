from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.corpora import (
    collect_row_counts,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)
from tickloom.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates

COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def expected_groups(rows) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    ranked = [
        sorted(ids, key=lambda i: (i is not None, i), reverse=True)
        for ids in ids_by_text.values()
    ]
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked
        for rank, doc_id in enumerate(ids)
    )


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (700, "text"),
        (701, "Text"),
        (702, "text "),
        (703, "téxt"),
        (704, "téxt"),
    ]
    return (
        [(i, generate_text(0 if i % 3 == 0 else i % 150, 8)) for i in range(600)]
        + near_duplicates
        + make_edge_case_rows()
    )


@pytest.mark.parametrize("salts", [1, 16])
def test_duplicate_groups_match_brute_force(spark, rows, salts):
    assert collect_row_counts(
        find_duplicate_groups(create_docs_df(spark, rows), salts), *COLUMNS
    ) == expected_groups(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark, rows):
    groups = find_duplicate_groups(
        create_docs_df(spark, rows), 4, digest=lambda text: length(text) % 2
    )
    assert collect_row_counts(groups, *COLUMNS) == expected_groups(rows)


def test_keeps_one_unmodified_row_per_text(spark, rows):
    docs = create_docs_df(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    actual = collect_row_counts(deduplicated, "doc_id", "text")
    assert not actual - Counter(rows)
    assert Counter(doc_id for doc_id, _ in actual.elements()) == Counter(
        doc_id for doc_id, _, _, is_kept in expected_groups(rows).elements() if is_kept
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicate_groups(create_docs_df(spark, [])).count()
        == drop_exact_duplicates(create_docs_df(spark, [])).count()
        == 0
    )
