"""Growing and walking isolation trees (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

This runs inside tasks, on one model's bounded share of rows. All trees of a forest advance together,
level by level. A forest is two flat arrays over its nodes in that order, roots first: the feature
that a node splits on (``LEAF`` for none), and its split point or, for a leaf, its path length. The
children of the k-th splitting node follow the roots at positions 2k and 2k + 1.
"""

import math

import numpy as np

LEAF = -1
SAMPLE_SIZE = 256

_SCORING_BATCH_ROWS = 512
# The multipliers of the MurmurHash3 finaliser.
_HASH_MULTIPLIERS = np.array([0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """The expected number of further splits that it takes to isolate one of ``size`` points."""
    size = np.asarray(size, dtype=np.float64)
    many = np.maximum(size, 3)
    return np.where(
        size > 2,
        2 * (np.log(many - 1) + np.euler_gamma) - 2 * (many - 1) / many,
        size - 1,
    )


def sampling_priorities(names: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """For each tree and each row, known by an integer name, a fixed random number between 0 and 1.

    A tree's sample is the rows with its lowest lots. That is a uniform draw without replacement from all rows,
    and a row can tell by itself whether it has a chance.
    """
    mixed = names.astype(np.uint64) + np.random.default_rng(seed).integers(
        2**64, size=(trees, 1), dtype=np.uint64
    )
    for multiplier in _HASH_MULTIPLIERS:
        mixed = (mixed ^ mixed >> np.uint64(33)) * multiplier
    return mixed / 2.0**64


def is_sample_candidate(
    names: np.ndarray, row_counts: np.ndarray, trees: int, seed: int
) -> np.ndarray:
    """Whether a row is, for some tree, among about the lowest two samples' worth of its model's ``row_counts`` lots.

    That fewer than one sample's worth pass has a probability below 1e-33.
    """
    return (
        sampling_priorities(names, trees, seed).min(axis=0) * row_counts
        <= 2 * SAMPLE_SIZE
    )


def build_trees(
    points: np.ndarray, names: np.ndarray, trees: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Grow each tree on its own sample of ``points``, drawn by the ``lots`` of their ``names``."""
    random = np.random.default_rng(seed)
    sample = min(SAMPLE_SIZE, len(points))
    drawn = np.argpartition(sampling_priorities(names, trees, seed), sample - 1)[
        :, :sample
    ].ravel()
    # One row per feature; the points of the current level's nodes lie side by side, node after node.
    members = points.T.astype(np.float32).take(drawn, axis=1)
    sizes = np.full(trees, sample)
    last_level = math.ceil(math.log2(sample))
    features, values = [], []
    for level in range(last_level + 1):
        if not len(sizes):
            break
        nodes = np.arange(len(sizes))
        starts = np.cumsum(sizes) - sizes
        lows = np.minimum.reduceat(members, starts, axis=1)
        highs = np.maximum.reduceat(members, starts, axis=1)
        feature = np.where(lows < highs, random.random(lows.shape), -1).argmax(axis=0)
        low = lows[feature, nodes]
        high = highs[feature, nodes]
        splits = (low < high) & (level < last_level)
        point = (
            low + random.random(len(sizes)) * (high.astype(np.float64) - low)
        ).astype(np.float32)
        point = np.where(point < high, point, low)
        features.append(np.where(splits, feature, LEAF))
        values.append(np.where(splits, point, level + average_path_length(sizes)))

        owner = np.repeat(nodes, sizes)
        moving = np.flatnonzero(splits[owner])
        owner = owner[moving]
        child = 2 * (np.cumsum(splits) - 1)[owner] + (
            members[feature[owner], moving] > point[owner]
        )
        # NumPy sorts narrow integers in linear time.
        by_child = np.argsort(
            child.astype(np.min_scalar_type(2 * len(sizes))), kind="stable"
        )
        members = members.take(moving[by_child], axis=1)
        sizes = np.bincount(child)
    return np.concatenate(features).astype(np.int8), np.concatenate(values).astype(
        "<f4"
    )


def score(
    points: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    trees: int,
    training_rows: int,
) -> np.ndarray:
    """The standard score of each point: between 0 and 1, and higher the sooner the trees isolate it."""
    sample = min(SAMPLE_SIZE, training_rows)
    splits = features != LEAF
    # A leaf is its own left child and sends every point left, so all walks can take the same steps.
    left = np.where(
        splits, trees + 2 * (np.cumsum(splits) - 1), np.arange(len(features))
    )
    feature = np.maximum(features, 0).astype(np.intp)
    point = np.where(splits, values, np.float32(np.inf))
    paths = np.empty(len(points))
    for start in range(0, len(points), _SCORING_BATCH_ROWS):
        chunk = np.ascontiguousarray(
            points[start : start + _SCORING_BATCH_ROWS], dtype=np.float32
        )
        first_cell = np.arange(0, chunk.size, chunk.shape[1])[:, None]
        node = np.broadcast_to(np.arange(trees), (len(chunk), trees))
        for _ in range(math.ceil(math.log2(sample))):
            node = left.take(node) + (
                chunk.take(first_cell + feature.take(node)) > point.take(node)
            )
        # Single-precision path lengths add up exactly in doubles, so equal points score equally.
        paths[start : start + len(chunk)] = values.take(node).sum(
            axis=1, dtype=np.float64
        )
    return np.exp2(-paths / trees / average_path_length(sample))
