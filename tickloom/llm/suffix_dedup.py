"""Remove byte substrings that occur in an earlier document, using suffix arrays built column by column.

Column-wise construction takes one pass per symbol of the longest string, and a corpus-wide index does not
fit in a single task. The corpus is therefore partitioned into many collections of short strings, such that
identical windows of ``length`` bytes always fall in the same collection:

1. Each window selects an anchor within itself, based only on its own bytes. Consecutive windows that share
   an anchor form a fragment, which is less than two windows long.
2. A fragment with a unique anchor cannot match anything. Identical fragments are deduplicated, keeping the
   one from the earliest document.
3. Fragments are grouped by anchor into collections of bounded size, and each collection is indexed. Suffixes
   that share a ``length``-byte prefix are adjacent in the index, which identifies each window's first occurrence.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from tickloom.llm import arrays
from tickloom.llm.collection_bwt import build_index
from tickloom.llm.corpus import SPANS_TYPE, join_on_row_key, select_keyed_texts
from tickloom.llm.hashing import mix64, pack_bytes, range_hashes, sliding_argmin
from tickloom.llm.occurrences import is_repeated, find_singleton_positions
from tickloom.llm.storage import TaskFolder, materialize
from tickloom.plans.parallel import task_count
from tickloom.plans.skew import KeySalting
from tickloom.sources.files import work_folder

COLLECTION_SIZE = 8192

_COLLECTIONS_PER_TASK = 24
# Each window of a fragment takes one bit of an int64 mask.
_MAX_FRAGMENT_WINDOWS = 62
_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
)


def remove_duplicate_bytes(
    docs: DataFrame, length: int = 50, collection_size: int = COLLECTION_SIZE
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller ID.

    Matches are evaluated on the original input and never span documents. Duplicates within a document, or
    between rows with the same ID, are kept. Rows with a null ID are left intact and never cause removals from
    other rows. Null text is treated as empty. Empty input produces empty output.

    Args:
        collection_size: Approximate number of fragments indexed together. Does not affect the result.

    Returns:
        One row per input row with doc_id, n_bytes, n_removed, ``removed`` (maximal half-open byte spans) and
        ``kept`` (the remaining bytes). A span can split a character, so ``kept`` may not be valid UTF-8.
    """
    if length < 1:
        raise ValueError("a match has at least one byte")
    texts_df = select_keyed_texts(docs)

    def hash_anchors(batch: pa.RecordBatch) -> tuple:
        fragments = _Fragments(batch["text"], length)
        return fragments.anchor_hashes(slice(None)), fragments.bounds

    with work_folder(docs.sparkSession, "suffixes") as work_dir:
        singletons_df = materialize(
            find_singleton_positions(texts_df, hash_anchors), work_dir
        )
        flagged_df = materialize(
            join_on_row_key(texts_df, singletons_df).mapInArrow(
                partial(_flag_shared_fragments, length=length),
                "doc_id long, text string, shared binary",
            )
        )
        fragments_df = materialize(
            flagged_df.mapInArrow(
                partial(_extract_shared_fragments, length=length),
                "anchor int, bytes binary, doc_id long",
            )
            .groupBy("anchor", "bytes")
            .agg(F.min("doc_id").alias("doc_id")),
            work_dir,
        )
        find_first_occurrences = partial(
            _find_first_occurrences,
            length=length,
            size=collection_size,
            folder=TaskFolder(work_dir.uri()),
        )
        first_occurrences_df = materialize(
            _group_by_anchor(fragments_df, length, collection_size)
            .mapInArrow(
                find_first_occurrences, "doc_id long, fragment long, windows long"
            )
            .groupBy("doc_id")
            .agg(collect_list(struct("fragment", "windows")).alias("firsts"))
        )
    return flagged_df.join(
        first_occurrences_df.hint("merge"), "doc_id", "left"
    ).mapInArrow(partial(_remove_duplicate_spans, length=length), _RESULT_SCHEMA)


class _Fragments:
    """The fragments of a batch of texts. Fragment ``i`` has ``windows[i]`` windows starting at byte ``starts[i]``.

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, WABI 2024). The anchor offset is the position of the
    window's minimum-hash probe modulo the number of possible offsets, so anchors change less often than probes.
    """

    def __init__(self, texts: pa.Array, length: int):
        self.data, self.text_bounds = arrays.flatten_bytes(texts)
        probe_length = min(7, length)
        n_offsets = min(max(1, (length - probe_length + 1) // 2), _MAX_FRAGMENT_WINDOWS)
        self._length = length
        self._anchor_length = length - n_offsets + 1

        probe_hashes = mix64(
            pack_bytes(self.data, probe_length)[
                : max(0, len(self.data) - probe_length + 1)
            ]
        )
        min_positions = sliding_argmin(probe_hashes, length - probe_length + 1).astype(
            np.int32
        )
        anchors = (
            min_positions
            - (min_positions - np.arange(len(min_positions), dtype=np.int32))
            // n_offsets
            * n_offsets
        )
        # Windows that cross a text boundary get no anchor.
        tail_lengths = np.minimum(np.diff(self.text_bounds), length - 1)
        crossing_windows = arrays.expand_ranges(
            self.text_bounds[1:] - tail_lengths, tail_lengths
        )
        anchors[crossing_windows[crossing_windows < len(anchors)]] = -1

        run_offsets = arrays.find_run_offsets(anchors)
        has_anchor = anchors[run_offsets[:-1]] >= 0
        self.starts = run_offsets[:-1][has_anchor]
        self.windows = np.diff(run_offsets)[has_anchor]
        self._anchors = anchors[self.starts]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def anchor_hashes(self, indices: np.ndarray | slice) -> np.ndarray:
        anchors = self._anchors[indices]
        return range_hashes(
            self.data, anchors, np.full(len(anchors), self._anchor_length)
        )

    def byte_ranges(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[indices], self.windows[indices] + self._length - 1


def _flag_shared_fragments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Add a ``shared`` column with one byte per fragment indicating whether it is a match candidate."""
    for batch in arrays.split_text_batches(batches):
        bounds = _Fragments(batch["text"], length).bounds
        has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        is_shared = is_repeated(batch["lone"], bounds) & np.repeat(
            has_id, np.diff(bounds)
        )
        yield batch.select(["doc_id", "text"]).append_column(
            "shared", arrays.build_binary_column(is_shared, bounds)
        )


def _locate_shared_fragments(
    batch: pa.RecordBatch, length: int
) -> tuple[_Fragments, np.ndarray, np.ndarray]:
    """Return a flagged batch's fragments, the indices of the shared fragments, and their row indices."""
    fragments = _Fragments(batch["text"], length)
    shared_indices = np.flatnonzero(arrays.flatten_bytes(batch["shared"])[0])
    return (
        fragments,
        shared_indices,
        arrays.offsets_to_range_ids(fragments.bounds)[shared_indices],
    )


def _extract_shared_fragments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        fragments, shared_indices, row_indices = _locate_shared_fragments(batch, length)
        starts, sizes = fragments.byte_ranges(shared_indices)
        yield pa.record_batch(
            {
                # From here on anchors are only used for partitioning, so 32 bits of the hash are enough.
                "anchor": fragments.anchor_hashes(shared_indices).astype(np.int32),
                "bytes": arrays.build_binary_column(
                    fragments.data[arrays.expand_ranges(starts, sizes)],
                    arrays.sizes_to_offsets(sizes),
                ),
                "doc_id": batch["doc_id"].take(row_indices),
            }
        )


def _group_by_anchor(fragments_df: DataFrame, length: int, size: int) -> DataFrame:
    """Repartition fragments by anchor and sort them within each partition.

    A skewed anchor with more fragments than fit in a collection is exploded into one row per window. Each row
    is re-keyed by a hash of the full window, and ``only`` holds the window's offset within its fragment.
    """
    salting = KeySalting.measure(fragments_df, ["anchor"], size)
    window_offsets_expr = f"sequence(0, length(bytes) - {length})"
    group_key_expr = (
        f"IF(`only` < 0, anchor, hash(substring(bytes, `only` + 1, {length})))"
    )
    keyed_df = (
        salting.counted(fragments_df)
        .selectExpr(
            "*", f"explode(IF(lanes > 1, {window_offsets_expr}, array(-1))) AS `only`"
        )
        .selectExpr(f"{group_key_expr} AS anchor", "bytes", "`only`", "doc_id")
    )
    n_partitions = task_count(
        fragments_df.sparkSession,
        salting.sizes.total,
        COLLECTION_SIZE * _COLLECTIONS_PER_TASK,
    )
    return keyed_df.repartition(n_partitions, "anchor").sortWithinPartitions("anchor")


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted input without splitting an anchor. All but the last batch have at least ``size`` rows."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if (
            len(buffer) > size
            and (
                last_group_start := arrays.find_run_offsets(
                    buffer["anchor"].to_numpy()
                )[-2]
            )
            >= size
        ):
            yield buffer[:last_group_start]
            buffer = buffer[last_group_start:]
    if buffer is not None:
        yield buffer


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], length: int, size: int, folder: TaskFolder
) -> Iterator[pa.RecordBatch]:
    """Yield a bitmask per fragment of the ``windows`` that occur in no earlier document, omitting zero masks."""
    for batch in _rebatch_by_anchor(batches, 4 * size):
        data, bounds = arrays.flatten_bytes(batch["bytes"])
        doc_ids = batch["doc_id"].to_numpy()
        window_offsets = batch["only"].to_numpy().astype(np.int64)
        start_offsets = np.maximum(window_offsets, 0)
        sizes = np.where(window_offsets < 0, np.diff(bounds), length)
        window_masks = (1 << (sizes - length + 1)) - 1

        # Skip single-document groups, which cannot contain cross-document duplicates.
        group_offsets = arrays.find_run_offsets(batch["anchor"].to_numpy())
        is_multi_doc = np.minimum.reduceat(
            doc_ids, group_offsets[:-1]
        ) < np.maximum.reduceat(doc_ids, group_offsets[:-1])
        group_starts = group_offsets[:-1][is_multi_doc]
        group_sizes = np.diff(group_offsets)[is_multi_doc]
        for collection in arrays.slice_by_size(group_sizes, size):
            indices = arrays.expand_ranges(
                group_starts[collection], group_sizes[collection]
            )
            strings = data[
                arrays.expand_ranges(
                    bounds[indices] + start_offsets[indices], sizes[indices]
                )
            ]
            window_masks[indices] ^= _find_duplicate_windows(
                strings,
                arrays.sizes_to_offsets(sizes[indices]),
                doc_ids[indices],
                length,
                folder,
            )

        fragment_hashes = range_hashes(data, bounds[:-1], np.diff(bounds)).view(
            np.int64
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "fragment": fragment_hashes,
                "windows": window_masks << start_offsets,
            }
        ).filter(window_masks != 0)


def _find_duplicate_windows(
    data: np.ndarray,
    bounds: np.ndarray,
    doc_ids: np.ndarray,
    length: int,
    folder: TaskFolder,
) -> np.ndarray:
    """Return a bitmask per string in a collection, marking windows that also occur in a string with a smaller ID."""
    index = build_index(data, bounds, folder)
    matches_previous = np.append(index.lcp >= length, False)
    match_ranks = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    positions = index.suffix_array(bounds)[match_ranks]
    string_indices = np.searchsorted(bounds, positions, "right") - 1
    is_group_start = ~matches_previous[match_ranks]
    min_doc_ids = np.minimum.reduceat(
        doc_ids[string_indices], np.flatnonzero(is_group_start)
    )[np.cumsum(is_group_start) - 1]
    is_duplicate = doc_ids[string_indices] > min_doc_ids
    duplicate_masks = np.zeros(len(doc_ids), np.int64)
    np.bitwise_or.at(
        duplicate_masks,
        string_indices[is_duplicate],
        1 << (positions - bounds[string_indices])[is_duplicate],
    )
    return duplicate_masks


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Remove all windows in each row's shared fragments, except first occurrences."""
    for batch in arrays.split_text_batches(batches):
        fragments, shared_indices, row_indices = _locate_shared_fragments(batch, length)
        first_occurrence_masks = _lookup_fragment_masks(
            batch["firsts"],
            row_indices,
            range_hashes(fragments.data, *fragments.byte_ranges(shared_indices)),
        )
        window_counts = fragments.windows[shared_indices]
        offsets = arrays.expand_ranges(0, window_counts)
        is_duplicate = (
            np.repeat(first_occurrence_masks, window_counts) >> offsets
        ) & 1 == 0
        duplicate_starts = (
            np.repeat(fragments.starts[shared_indices], window_counts) + offsets
        )[is_duplicate]
        row_indices, starts, ends = arrays.merge_spans(
            np.repeat(row_indices, window_counts)[is_duplicate],
            duplicate_starts,
            duplicate_starts + length,
        )

        n_bytes = np.diff(fragments.text_bounds)
        n_removed = np.bincount(row_indices, ends - starts, len(batch)).astype(np.int64)
        kept_bytes = fragments.data[
            arrays.uncovered_mask(len(fragments.data), starts, ends)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "n_removed": n_removed,
                "removed": arrays.build_span_column(
                    row_indices, starts, ends, fragments.text_bounds
                ),
                "kept": arrays.build_binary_column(
                    kept_bytes, arrays.sizes_to_offsets(n_bytes - n_removed)
                ),
            }
        )


def _lookup_fragment_masks(
    first_occurrences: pa.Array, row_indices: np.ndarray, fragment_hashes: np.ndarray
) -> np.ndarray:
    """Return the bitwise OR of the masks in ``first_occurrences`` for each (row index, fragment hash) pair."""
    entries, bounds = arrays.flatten_lists(first_occurrences)
    entry_hashes, masks = (field.to_numpy() for field in entries.flatten())
    all_row_indices = np.concatenate(
        [arrays.offsets_to_range_ids(bounds), row_indices]
    ).astype(np.uint64)
    keys, key_indices = np.unique(
        np.concatenate([entry_hashes.view(np.uint64), fragment_hashes])
        + all_row_indices,
        return_inverse=True,
    )
    merged_masks = np.zeros(len(keys), np.int64)
    np.bitwise_or.at(merged_masks, key_indices[: len(masks)], masks)
    return merged_masks[key_indices[len(masks) :]]
