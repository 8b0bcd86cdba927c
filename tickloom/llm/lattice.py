"""Batched segmentation lattices for short strings, with a forward Viterbi pass and backward A* n-best search.

The search is from Nagata, "A Stochastic Japanese Morphological Analyzer Using a Forward-DP Backward-A*
N-Best Search Algorithm" (COLING 1994).
"""

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import accumulate, count, pairwise

import numpy as np

from tickloom.llm import arrays
from tickloom.llm.pieces import Vocabulary

UNREACHABLE_COST = 1 << 62


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


class Lattice:
    """All segmentations of the strings ``data[offsets[i]:offsets[i + 1]]``.

    Each string has a node before every byte and one at its end. An edge is a piece matching the bytes between two nodes.

    Attributes:
        costs: the cost of each string's best path.
        regrets: the extra cost of each string's second-best path, or ``UNREACHABLE_COST`` if there is none.
        pieces, piece_bounds: the concatenated piece ids of the best paths, and each string's offsets into them.
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        vocabulary: Vocabulary,
        transitions: np.ndarray,
    ):
        self._sources, targets, self._pieces, depths = _build_edges(
            data, offsets, vocabulary, transitions
        )
        self._edge_costs = vocabulary.costs.take(self._pieces)
        self._last_nodes = offsets[1:] + np.arange(len(offsets) - 1)

        num_nodes = len(data) + len(offsets)
        edge_offsets = arrays.find_run_offsets(targets)
        reachable = targets[edge_offsets[:-1]].astype(np.intp)
        self._incoming = np.zeros((num_nodes, 2), np.int32)
        self._incoming[reachable, 0], self._incoming[reachable, 1] = (
            edge_offsets[:-1],
            edge_offsets[1:],
        )

        # Nodes at the same depth in their strings are independent, so they are scored in one vectorized step.
        self._forward = np.zeros(num_nodes, np.int64)
        slack = np.empty(len(targets), np.int64)
        for start, end in pairwise(arrays.find_run_offsets(depths[edge_offsets[:-1]])):
            edges = slice(edge_offsets[start], edge_offsets[end])
            slack[edges] = (
                self._forward.take(self._sources[edges]) + self._edge_costs[edges]
            )
            self._forward[reachable[start:end]] = np.minimum.reduceat(
                slack[edges], edge_offsets[start:end] - edge_offsets[start]
            )
        slack -= self._forward.take(targets)
        self.costs = self._forward[self._last_nodes]

        tight_edges = np.flatnonzero(slack == 0)
        best_edges = tight_edges[arrays.find_run_offsets(targets[tight_edges])[:-1]]
        slack[best_edges] = UNREACHABLE_COST
        backpointers = np.full(num_nodes, -1, np.int32)
        node_regrets = np.full(num_nodes, UNREACHABLE_COST)
        backpointers[reachable], node_regrets[reachable] = (
            best_edges,
            np.minimum.reduceat(slack, edge_offsets[:-1]),
        )

        best_path_nodes = self._trace_back(backpointers)
        self.pieces = self._pieces[backpointers[best_path_nodes]]
        self.piece_bounds = np.searchsorted(
            best_path_nodes, offsets + np.arange(len(offsets))
        )
        self.regrets = np.minimum.reduceat(
            node_regrets[best_path_nodes], self.piece_bounds[:-1]
        )

    def paths(self, string_ids: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (cost, pieces per string) for each path through the concatenated strings, lowest cost first.

        The search runs backwards. A node's forward score is an exact A* heuristic, so no partial path is expanded
        unnecessarily. Ties are broken in LIFO order, so that the first path matches ``pieces``.
        """
        prefix_costs = [0, *accumulate(self.costs[string_ids].tolist())]
        last_nodes = self._last_nodes[string_ids].tolist()
        tiebreaker = count(0, -1)
        # Node 0 has no incoming edges, so the search begins by stepping to the end of the last string.
        heap = [(prefix_costs[-1], next(tiebreaker), 0, len(string_ids), 0, None)]
        while heap:
            _, _, suffix_cost, position, node, suffix = heappop(heap)
            start, end = self._incoming[node].tolist()
            if start == end and position == 0:
                yield suffix_cost, _backtrack_path(suffix, len(string_ids))
                continue
            if start == end:
                position -= 1
                start, end = self._incoming[last_nodes[position]].tolist()
            for edge in range(end - 1, start - 1, -1):
                source = self._sources.item(edge)
                cost = suffix_cost + self._edge_costs.item(edge)
                estimate = cost + self._forward.item(source) + prefix_costs[position]
                path = position, self._pieces.item(edge), suffix
                heappush(
                    heap, (estimate, next(tiebreaker), cost, position, source, path)
                )

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        """Return the end node of each piece on the best paths, in ascending order."""
        is_on_path = np.zeros(len(backpointers), bool)
        nodes = self._last_nodes
        while len(nodes := nodes[backpointers[nodes] >= 0]):
            is_on_path[nodes] = True
            nodes = self._sources[backpointers[nodes]]
        return np.flatnonzero(is_on_path)


def _build_edges(
    data: np.ndarray,
    offsets: np.ndarray,
    vocabulary: Vocabulary,
    transitions: np.ndarray,
) -> list[np.ndarray]:
    """Return each edge's source, target, piece id, and the target's depth in its string.

    Edges are sorted by depth. Each node's incoming edges are contiguous, longest first.
    """
    string_ids = arrays.offsets_to_range_ids(offsets).astype(np.int32)
    starts, ends, pieces = _find_piece_matches(
        data, offsets[1:].take(string_ids), vocabulary, transitions
    )
    edge_string_ids = string_ids.take(starts)
    depths = ends - offsets.astype(np.int32).take(edge_string_ids)
    # Both stable sorts are fast: the matches arrive as a few ascending runs, and depths fit in a narrow dtype.
    order = np.argsort(ends, kind="stable")
    order = order.take(
        np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))).take(order),
            kind="stable",
        )
    )
    return [
        column.take(order)
        for column in (starts + edge_string_ids, ends + edge_string_ids, pieces, depths)
    ]


def _find_piece_matches(
    data: np.ndarray,
    string_ends: np.ndarray,
    vocabulary: Vocabulary,
    transitions: np.ndarray,
) -> list:
    """Return each match's start, end and piece id, longest first, by traversing the trie from all characters at once."""
    char_offsets = np.append(np.flatnonzero(~is_utf8_continuation(data)), len(data))
    char_ends = np.repeat(char_offsets[1:], np.diff(char_offsets))
    has_piece = np.zeros(len(data) + 1, bool)
    starts = char_offsets[:-1]
    nodes = 0
    length = 0
    matches = []
    while len(starts):
        nodes = transitions.take(
            np.intp(256) * nodes + data.take(starts + length, mode="clip")
        )
        active = np.flatnonzero(
            (nodes > 0) & (starts + length < string_ends.take(starts))
        )
        starts = starts.take(active)
        nodes = nodes.take(active)
        length = length + 1
        pieces = vocabulary.node_pieces.take(nodes)
        terminal_indices = np.flatnonzero(pieces >= 0)
        ends = starts.take(terminal_indices) + length
        has_piece[ends[ends == char_ends.take(ends - length)]] = True
        matches.append(
            np.array([ends - length, ends, pieces.take(terminal_indices)], np.int32)
        )
    byte_fallbacks = np.flatnonzero(~has_piece.take(char_ends))
    matches.append(
        np.array(
            [
                byte_fallbacks,
                byte_fallbacks + 1,
                vocabulary.byte_pieces[data[byte_fallbacks]],
            ],
            np.int32,
        )
    )
    return list(np.hstack(matches[::-1]))


def _backtrack_path(path: tuple | None, num_strings: int) -> list[list[int]]:
    pieces = [[] for _ in range(num_strings)]
    while path:
        position, piece, path = path
        pieces[position].append(piece)
    return pieces
