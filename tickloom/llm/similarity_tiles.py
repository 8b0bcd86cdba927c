"""Compare node pairs within a tile in a single task, so only matching pairs are materialized as rows."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tickloom.llm.shingles import Shingler

# Bit flags: a tile pairs its left-side nodes with its right-side nodes. A node may be on both sides.
LEFT, RIGHT = 1, 2
EDGE_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
)


class UnionFind(dict):
    """Disjoint-set structure that maps each merged label to a smaller parent label."""

    def root(self, label: int) -> int:
        while label in self:
            parent = self[label]
            self[label] = self.get(parent, parent)
            label = parent
        return label

    def merge(self, label_a: int, label_b: int) -> None:
        min_root, max_root = sorted((self.root(label_a), self.root(label_b)))
        if min_root < max_root:
            self[max_root] = min_root


def links_in_tiles(
    rows: Iterator[dict], shingling: Shingler, spanning: bool
) -> Iterator[dict]:
    """Yield similarity edges from rows sorted by ``tile``. If ``spanning``, skip pairs already connected in a tile."""
    for _, tile_rows in groupby(rows, itemgetter("tile")):
        nodes, union_find = list(tile_rows), UnionFind()
        prefixes = [
            [
                frozenset(node["tokens"]),
                *shingling.read_prefixes(node["other_prefixes"]),
            ]
            for node in nodes
        ]
        for i, j in _find_candidate_pairs(nodes, shingling.percent):
            a, b = nodes[i], nodes[j]
            if union_find.root(a["class"]) == union_find.root(b["class"]):
                continue
            all_prefixes_overlap = not any(
                map(frozenset.isdisjoint, prefixes[i], prefixes[j])
            )
            if all_prefixes_overlap and (
                similarity := shingling.similarity(a["shingles"], b["shingles"])
            ):
                yield {"node": a["node"], "other": b["node"], "similarity": similarity}
                if spanning:
                    union_find.merge(a["class"], b["class"])


def stars(links: Iterator[dict]) -> Iterator[dict]:
    """Convert edges to star graphs, linking each node directly to the smallest node in its connected component."""
    union_find = UnionFind()
    for edge in links:
        union_find.merge(edge["node"], edge["other"])
    return ({"node": node, "other": union_find.root(node)} for node in list(union_find))


def _find_candidate_pairs(nodes: list[dict], threshold_pct: int) -> list[list[int]]:
    """Return index pairs from opposite sides and different classes whose shingle overlap could meet the threshold."""
    get_fields = itemgetter("side", "class", "size", "shared", "unseen")
    side, label, size, shared, unseen = np.array([get_fields(node) for node in nodes]).T
    cross_side = np.outer(side & LEFT > 0, side & RIGHT > 0)
    max_overlap = np.minimum(
        np.minimum.outer(shared, shared) + np.maximum.outer(unseen, unseen),
        np.minimum.outer(size, size),
    )
    can_match = (100 + threshold_pct) * max_overlap >= threshold_pct * np.add.outer(
        size, size
    )
    return np.argwhere(
        np.triu(
            (cross_side | cross_side.T) & np.not_equal.outer(label, label) & can_match
        )
    ).tolist()
