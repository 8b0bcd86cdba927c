from collections import Counter

import pytest

from tests.llm.corpora import (
    collect_row_counts,
    apply_random_edits,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tickloom.llm.substring_dedup import remove_repeated_passages

COLUMNS = "doc_id", "n_words", "n_removed", "kept_text"


def brute_force_dedup(rows, window: int) -> Counter:
    words_by_doc = [tokenize(text, lower=False) for _, text in rows]
    ngrams_by_doc = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    result = Counter()
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        result[
            doc_id,
            len(words),
            len(removed_indices),
            " ".join(w for i, w in enumerate(words) if i not in removed_indices),
        ] += 1
    return result


def test_matches_brute_force_near_window_length(spark):
    rows = make_edge_case_rows() + [
        (i, apply_random_edits(generate_text(1, 300), i, i % 4)) for i in range(12)
    ]
    for length in (9, 18, 34, 35, 36, 80):
        passage = generate_text(1000 + length, length)
        rows += [(100 + length, f"{generate_text(length, 40)}\n{passage}")]
        rows += [(200 + length, f"{passage}\t {generate_text(-7 * length, 5)}")]
    rows += [
        (300, f"{generate_text(2, 40)} between {generate_text(2, 40)}"),
        (301, generate_text(3, 40)),
        (302, generate_text(3, 40).upper()),
    ]
    assert collect_row_counts(
        remove_repeated_passages(create_docs_df(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows, 35)


@pytest.mark.parametrize(("window", "seed"), [(1, 1), (7, 1), (12, 3)])
def test_handles_partial_repeats_with_small_vocabulary(spark, window, seed):
    rows = [
        (i, generate_text(i, i, vocabulary=2 if window > 7 else 3)) for i in range(70)
    ]
    assert collect_row_counts(
        remove_repeated_passages(create_docs_df(spark, rows), window, seed), *COLUMNS
    ) == brute_force_dedup(rows, window)


def test_reports_removed_spans_as_word_offsets(spark):
    rows = [(1, "a b c d x a b c y"), (2, "b c"), (3, "d x")]
    actual = {
        row.doc_id: row
        for row in remove_repeated_passages(create_docs_df(spark, rows, 1), 3).collect()
    }
    assert [tuple(span) for span in actual[1].removed] == [(0, 3), (5, 8)]
    assert (actual[1].kept_text, actual[2].removed, actual[3].removed) == (
        "d x y",
        [],
        [],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 99)), (2, generate_text(2, 99))]]
)
def test_removes_nothing_without_repeated_passages(spark, rows):
    assert collect_row_counts(
        remove_repeated_passages(create_docs_df(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows, 35)
