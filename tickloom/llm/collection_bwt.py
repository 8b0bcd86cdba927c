"""Burrows-Wheeler transform (BWT), longest common prefix (LCP) array and suffix array of a string collection.

The column-wise algorithm is from Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for
Next-Generation Sequencing Datasets" (WABI 2012). The strings are right-aligned. Pass ``j`` inserts the suffix
of length ``j`` of every string, consuming one new symbol from each. Each pass reads the previous BWT and LCP
arrays sequentially from a file and writes the updated ones. Suffixes are never compared directly.
"""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.storage import TaskFolder

# Sentinel preceding each string's first byte. Bytes are stored as value + 1, which cannot overflow for UTF-8.
_START_SYMBOL = 0


@dataclass(frozen=True)
class CollectionIndex:
    """BWT and LCP arrays with one entry per sorted suffix. Empty suffixes come first; ties keep string order.

    Attributes:
        bwt: the symbol preceding each suffix.
        lcp: the length in bytes of each suffix's longest common prefix with the previous suffix.
    """

    bwt: np.ndarray
    lcp: np.ndarray

    def suffix_array(self, offsets: np.ndarray) -> np.ndarray:
        """Return each suffix's start offset in the collection, traversing all strings backwards by LF mapping."""
        lf_mapping = np.empty(len(self.bwt), np.int32)
        lf_mapping[np.argsort(self.bwt, kind="stable")] = np.arange(
            len(self.bwt), dtype=np.int32
        )
        starts = np.empty(len(self.bwt), np.int32)
        ranks = np.arange(len(offsets) - 1)
        positions = offsets[1:]
        while len(ranks):
            starts[ranks] = positions
            is_active = self.bwt[ranks] != _START_SYMBOL
            ranks = lf_mapping[ranks[is_active]]
            positions = positions[is_active] - 1
        return starts


def build_index(
    data: np.ndarray, offsets: np.ndarray, folder: TaskFolder
) -> CollectionIndex:
    """Index the strings ``data[offsets[i]:offsets[i + 1]]``, spilling to ``folder``. Byte 255 must not occur."""
    sizes = np.diff(offsets)
    symbols = np.append(data + np.uint8(1), np.uint8(_START_SYMBOL))
    max_length = int(sizes.max(initial=0))
    lcp_dtype = np.min_scalar_type(max_length)

    def get_preceding_symbols(string_ids: np.ndarray, depth: int) -> np.ndarray:
        return symbols[
            np.where(sizes[string_ids] > depth, offsets[string_ids + 1] - depth - 1, -1)
        ]

    string_ids = ranks = np.arange(len(sizes))
    with folder.work_file() as current_file, folder.work_file() as next_file:
        _write_index(
            folder,
            current_file,
            CollectionIndex(
                get_preceding_symbols(string_ids, 0), np.zeros(len(sizes), lcp_dtype)
            ),
        )
        for depth in range(1, max_length + 1):
            prev_index = _read_index(folder, current_file, lcp_dtype)
            is_active = prev_index.bwt[ranks] != _START_SYMBOL
            string_ids, ranks, lcp_before, lcp_after = _find_insert_positions(
                prev_index, len(sizes), string_ids[is_active], ranks[is_active]
            )
            _write_index(
                folder,
                next_file,
                _insert_suffixes(
                    prev_index,
                    ranks,
                    get_preceding_symbols(string_ids, depth),
                    lcp_before,
                    lcp_after,
                ),
            )
            current_file, next_file = next_file, current_file
        return _read_index(folder, current_file, lcp_dtype)


def _find_insert_positions(
    index: CollectionIndex,
    num_empty_suffixes: int,
    string_ids: np.ndarray,
    ranks: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Find the new ranks of the suffixes at ``ranks`` (ascending) after prepending their BWT symbols.

    Suffixes starting with the same symbol are ordered by that symbol's occurrences in the BWT. The LCP of two
    such adjacent suffixes is one plus the minimum LCP between those occurrences.

    Returns:
        The string ids, their new ranks, and their LCPs with the previous and next suffix, in new rank order.
    """
    ranks_by_symbol = np.argsort(index.bwt, kind="stable")[
        len(index.bwt) - np.count_nonzero(index.bwt) :
    ]
    is_new = np.zeros(len(index.bwt), bool)
    is_new[ranks] = True
    positions = np.flatnonzero(is_new.take(ranks_by_symbol))
    current_ranks = ranks_by_symbol[positions]
    prev_ranks = ranks_by_symbol.take(positions - 1, mode="clip")
    next_ranks = ranks_by_symbol.take(positions + 1, mode="clip")
    string_ids = string_ids[np.argsort(index.bwt[ranks], kind="stable")]
    return (
        string_ids,
        num_empty_suffixes + positions,
        _extended_lcp(index, prev_ranks, current_ranks),
        _extended_lcp(index, current_ranks, next_ranks),
    )


def _extended_lcp(
    index: CollectionIndex, left_ranks: np.ndarray, right_ranks: np.ndarray
) -> np.ndarray:
    same_symbol_pairs = np.flatnonzero(
        (left_ranks < right_ranks) & (index.bwt[left_ranks] == index.bwt[right_ranks])
    )
    # Process the ranges in reverse order so reduceat does not scan the gaps between them.
    reversed_pairs = same_symbol_pairs[::-1]
    boundaries = (
        np.column_stack(
            [left_ranks[reversed_pairs], right_ranks[reversed_pairs]]
        ).ravel()
        + 1
    )
    lcp = np.zeros(len(left_ranks), index.lcp.dtype)
    lcp[reversed_pairs] = (
        np.minimum.reduceat(np.append(index.lcp, index.lcp[:1]), boundaries)[::2] + 1
    )
    return lcp


def _insert_suffixes(
    index: CollectionIndex,
    ranks: np.ndarray,
    symbols: np.ndarray,
    lcp_before: np.ndarray,
    lcp_after: np.ndarray,
) -> CollectionIndex:
    size = len(index.bwt) + len(ranks)
    is_existing = np.ones(size, bool)
    is_existing[ranks] = False
    bwt = np.empty(size, np.uint8)
    lcp = np.empty(size + 1, index.lcp.dtype)
    bwt[is_existing], lcp[:size][is_existing] = index.bwt, index.lcp
    bwt[ranks], lcp[ranks + 1], lcp[ranks] = symbols, lcp_after, lcp_before
    return CollectionIndex(bwt, lcp[:size])


def _write_index(folder: TaskFolder, name: str, index: CollectionIndex) -> None:
    with folder.create(name) as file:
        file.write(index.bwt)
        file.write(index.lcp)


def _read_index(folder: TaskFolder, name: str, lcp_dtype: np.dtype) -> CollectionIndex:
    with folder.open(name) as file:
        num_entries = file.size() // (1 + lcp_dtype.itemsize)
        return CollectionIndex(
            np.frombuffer(file.read(num_entries), np.uint8),
            np.frombuffer(file.read(), lcp_dtype),
        )
