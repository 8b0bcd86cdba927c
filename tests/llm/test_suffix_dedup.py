import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm.corpora import (
    apply_random_edits,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)
from tickloom.llm.arrays import sizes_to_offsets
from tickloom.llm.collection_bwt import build_index
from tickloom.llm.storage import TaskFolder
from tickloom.llm.suffix_dedup import remove_duplicate_bytes


def brute_force_dedup(rows, length: int) -> Counter:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_substring = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for i in range(len(data) - length + 1):
            min_id_by_substring.setdefault(data[i : i + length], doc_id)
    result = Counter()
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_id_by_substring[data[i : i + length]] < doc_id:
                removed_mask[i : i + length] = True
        span_offsets = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        result[
            doc_id,
            len(data),
            removed_mask.sum(),
            tuple(span_offsets),
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        ] += 1
    return result


def collect_dedup_results(spark, rows, *args) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(offset for span in row.removed for offset in span),
            bytes(row.kept),
        )
        for row in remove_duplicate_bytes(create_docs_df(spark, rows), *args).collect()
    )


@pytest.mark.parametrize("seed", range(30))
def test_index_matches_naive_suffix_sort(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = b"\x00ab\xf4"[: 1 + seed % 4]
    strings = [
        bytes(rng.choices(alphabet, k=rng.choice([0, 1, 5, 20, 300])))
        for _ in range(seed)
    ]
    offsets = sizes_to_offsets(np.array([len(string) for string in strings], int))
    index = build_index(
        np.frombuffer(b"".join(strings), np.uint8),
        offsets,
        TaskFolder(f"file:{tmp_path}"),
    )

    suffixes = sorted(
        (string[i:], n, i)
        for n, string in enumerate(strings)
        for i in range(len(string) + 1)
    )
    assert index.suffix_array(offsets).tolist() == [
        offsets[n] + i for _, n, i in suffixes
    ]
    assert index.bwt.tolist() == [
        strings[n][i - 1] + 1 if i else 0 for _, n, i in suffixes
    ]
    assert index.lcp[1:].tolist() == [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert not list(tmp_path.iterdir())


def test_matches_brute_force_near_min_match_length(spark):
    rows = make_edge_case_rows() + [
        (20 - i, apply_random_edits(generate_text(1, 200), i, i % 5)) for i in range(12)
    ]
    for length in (29, 49, 50, 51, 130):
        shared = generate_text(1000 + length, 50)[:length]
        rows += [
            (100 + length, f"é{generate_text(length, 30)}<{shared}"),
            (300 + length, f"{shared}>{generate_text(7 * length, 9)}"),
        ]
    assert collect_dedup_results(spark, rows) == brute_force_dedup(rows, 50)


def test_handles_skewed_anchor_exceeding_collection_capacity(spark):
    shared = "the very same line of forty-odd bytes in all"
    rows = [
        (i, f"{generate_text(i, 12, 2)} {shared} {generate_text(-i - 500, 12, 2)}")
        for i in range(150)
    ]
    assert collect_dedup_results(spark, rows, 50, 40) == brute_force_dedup(rows, 50)


@pytest.mark.parametrize("length", [1, 12, 200])
def test_handles_partial_matches_with_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (i // 2, "".join(rng.choices("ab", [length, 2], k=7 * i))) for i in range(60)
    ]
    assert collect_dedup_results(spark, rows, length) == brute_force_dedup(rows, length)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert collect_dedup_results(spark, rows) == brute_force_dedup(rows, 50)
