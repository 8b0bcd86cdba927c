"""Remove duplicate passages by iteratively doubling the length of repeated word n-grams.

A window can only repeat if all of its sub-windows do, so each window starts from a short seed: the
sub-window with the minimum fingerprint. The seed depends only on the window's words, so identical windows
select identical seeds and no duplicate is missed. Adjacent windows usually share a seed, so few seeds need
to be counted. Only repeated sub-windows are doubled in length and counted again, until no candidates remain
or the sub-windows reach the full window length.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm import arrays
from tickloom.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    SPANS_TYPE,
    join_on_row_key,
    select_keyed_texts,
)
from tickloom.llm.hashing import window_hashes, sliding_argmin
from tickloom.llm.occurrences import is_repeated, find_singleton_positions
from tickloom.llm.storage import materialize
from tickloom.llm.words import Words
from tickloom.sources.files import work_folder

# Shorter seeds repeat by chance so often that counting them prunes few candidates.
MIN_SEED_WORDS = 8

_CANDIDATES_SCHEMA = f"{ROW_KEY_SCHEMA}, text string, candidates {SPANS_TYPE}"
_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, min_seed_words: int = MIN_SEED_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at another position, in any row.

    Words are split on ASCII whitespace and compared without normalization, using window and seed fingerprints.
    All occurrences are removed, so duplicate rows are emptied. IDs do not affect matching and may be null or
    duplicated. Null text has no words, and text with fewer than ``window`` words keeps all of them. Empty input
    produces empty output.

    Returns:
        One row per input row with doc_id, n_words, n_removed, ``removed`` (half-open word spans) and
        ``kept_text`` (the remaining words joined by single spaces).
    """
    if window < 1 or min_seed_words < 1:
        raise ValueError("windows and seeds have at least one word")
    texts_df = select_keyed_texts(docs)
    lengths = _doubling_lengths(window, min_seed_words)
    with work_folder(docs.sparkSession, "passages") as work_dir:
        candidates_df = texts_df
        for level in range(1, len(lengths) + 1):
            build_parts = partial(_WindowParts, window=window, lengths=lengths[:level])
            candidates_df = materialize(
                _filter_repeated_candidates(
                    candidates_df, build_parts, is_last=level == len(lengths)
                ),
                work_dir,
            )
            if candidates_df.isEmpty():
                break
        duplicates_df = materialize(
            candidates_df.select(*ROW_KEY, "candidates").distinct()
        )
    return join_on_row_key(texts_df, duplicates_df).mapInArrow(
        partial(_remove_duplicate_spans, window=window), _RESULT_SCHEMA
    )


def _doubling_lengths(window: int, min_length: int) -> list[int]:
    lengths = [window]
    while lengths[0] > 1 and math.ceil(lengths[0] / 2) >= min_length:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    return lengths


class _WindowParts:
    """A batch's candidate windows and their sub-windows (parts), extended from the seeds through ``lengths``."""

    def __init__(self, batch: pa.RecordBatch, window: int, lengths: Sequence[int]):
        self.words = Words.split(batch["text"], lower=False)
        self.windows = _candidate_windows(batch, self.words, window)
        self._hashes = self.words.hashes()
        self._length = lengths[-1]
        self._seed_hashes = window_hashes(self._hashes, lengths[0])
        starts = seeds = sliding_argmin(self._seed_hashes, window - lengths[0] + 1)[
            self.windows
        ]
        for prev_length, next_length in pairwise(lengths):
            can_extend_right = starts + next_length <= self.windows + window
            starts = np.where(
                can_extend_right,
                starts,
                np.maximum(starts + prev_length - next_length, self.windows),
            )
        is_start = np.zeros(len(self.words), bool)
        is_start[starts] = True
        self._starts = np.flatnonzero(is_start)
        self.part_of_window = np.cumsum(is_start)[starts] - 1
        self._seeds = np.empty_like(self._starts)
        self._seeds[self.part_of_window] = seeds
        self.bounds = np.searchsorted(self._starts, self.words.bounds)

    def fingerprints(self) -> np.ndarray:
        return window_hashes(self._hashes, self._length)[self._starts]

    def seed_fingerprints(self) -> np.ndarray:
        return self._seed_hashes[self._seeds]


def _candidate_windows(batch: pa.RecordBatch, words: Words, window: int) -> np.ndarray:
    """Return the start word index of each window in ``candidates``, or of all windows if that column is absent."""
    if "candidates" not in batch.column_names:
        return arrays.expand_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
    spans, bounds = arrays.flatten_lists(batch["candidates"])
    starts, ends = (field.to_numpy() for field in spans.flatten())
    return arrays.expand_ranges(
        starts + words.bounds[arrays.offsets_to_range_ids(bounds)], ends - starts
    )


def _filter_repeated_candidates(
    df: DataFrame, build_parts: Callable[[pa.RecordBatch], _WindowParts], is_last: bool
) -> DataFrame:
    """Run one level: filter ``candidates`` to windows whose sub-window repeats, and drop rows with none left."""

    def compute_fingerprints(batch: pa.RecordBatch) -> tuple:
        parts = build_parts(batch)
        # Before the last level, a hash collision only delays pruning a candidate.
        return (
            parts.fingerprints(),
            *([parts.seed_fingerprints()] if is_last else []),
            parts.bounds,
        )

    def prune_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            parts = build_parts(batch)
            remaining_windows = parts.windows[
                is_repeated(batch["lone"], parts.bounds)[parts.part_of_window]
            ]
            spans = arrays.build_span_column(
                *_covered_spans(parts.words, remaining_windows, 1), parts.words.bounds
            )
            pruned_batch = batch.select([*ROW_KEY, "text"]).append_column(
                "candidates", spans
            )
            yield pruned_batch.filter(pc.greater(spans.value_lengths(), 0))

    candidates_df = join_on_row_key(
        df, find_singleton_positions(df, compute_fingerprints, 1 + is_last)
    ).mapInArrow(prune_candidates, _CANDIDATES_SCHEMA)
    return candidates_df.drop("text") if is_last else candidates_df


def _covered_spans(
    words: Words, starts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    return arrays.merge_spans(
        np.searchsorted(words.bounds, starts, "right") - 1, starts, starts + length
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        words = Words.split(batch["text"], lower=False)
        row_indices, starts, ends = _covered_spans(
            words, _candidate_windows(batch, words, window), window
        )
        n_removed = np.bincount(row_indices, ends - starts, len(batch)).astype(np.int64)
        kept_words = words.spellings().filter(
            arrays.uncovered_mask(len(words), starts, ends)
        )
        words_by_row = arrays.build_list_column(
            kept_words.view(pa.string()),
            arrays.sizes_to_offsets(words.counts - n_removed),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": arrays.build_span_column(
                    row_indices, starts, ends, words.bounds
                ),
                "kept_text": pc.binary_join(words_by_row, " "),
            }
        )
