"""Word shingle sets and their prefixes under several global orderings, for prefix filtering."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm import arrays
from tickloom.llm.corpus import ROW_KEY, ROW_KEY_SCHEMA
from tickloom.llm.hashing import chain, window_hashes
from tickloom.llm.words import Words

_NUM_COUNTERS = 1 << 22
_NUM_SLICES = 256
# In the primary ordering, a shingle's sort key is its frequency followed by this many hash bits.
_HASH_BITS = 40
_SPARE_PERCENT = 10


@dataclass(frozen=True)
class Shingler:
    """Builds shingles of ``words`` words for a Jaccard similarity join with a threshold of ``percent``."""

    words: int
    percent: int
    orders: int

    def __post_init__(self):
        if self.words < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and orders must be positive, and percent between 1 and 100"
            )

    @property
    def spare(self) -> int:
        """Extra prefix length in the primary ordering, as a percentage of the set size.

        Similar sets then share that many prefix shingles rather than just one, so that many can be skipped.
        """
        return min(self.percent, _SPARE_PERCENT)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text with too few words yields a single shingle."""
        words = Words.split(texts)
        hashes = words.hashes()
        shingles = window_hashes(hashes, self.words)
        return [
            (
                arrays.distinct(shingles[start : end - self.words + 1])
                if end - start >= self.words
                else ~window_hashes(hashes[start:end], end - start)
            )
            for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
        ]

    def profiles(self, df: DataFrame, frequencies: np.ndarray) -> DataFrame:
        """Compute the ``size``, ``digest`` and extended ``prefix`` (rarest first) of each row's shingle set.

        The prefix holds sort keys. Shingles with colliding keys are treated as equal, which can only add candidates.
        """

        def compute_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_text_batches(batches):
                shingle_sets = self.sets(batch["text"])
                shingles = np.concatenate(shingle_sets)
                sizes = list(map(len, shingle_sets))
                keys = (
                    frequencies.take(_counter_indices(shingles)).astype(np.uint64)
                    << _HASH_BITS
                )
                keys |= shingles >> (64 - _HASH_BITS)
                prefixes = _select_prefixes(
                    keys.view(np.int64), sizes, 100 - self.percent + self.spare
                )
                yield pa.record_batch(
                    {
                        **{key: batch[key] for key in ROW_KEY},
                        "size": sizes,
                        "digest": [
                            blake2b(shingle_set, digest_size=16).digest()
                            for shingle_set in shingle_sets
                        ],
                        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                    }
                )

        return df.mapInArrow(
            compute_profiles,
            f"{ROW_KEY_SCHEMA}, size long, digest binary, prefix array<long>",
        )

    def details(self, df: DataFrame, frequencies: np.ndarray) -> DataFrame:
        """Replace each row's text with its ``other_prefixes`` and full set of ``shingles``, serialized as bytes.

        Under any ordering, the prefixes of two similar sets share a shingle. The secondary orderings sort by
        the frequency's order of magnitude, then by an independent hash, so a chance overlap in one
        prefix is unlikely to repeat in the next.
        """
        salts = np.arange(1, self.orders, dtype=np.uint64)[:, None]

        def add_shingle_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_text_batches(batches):
                shingle_sets = self.sets(batch["text"])
                shingles = np.concatenate(shingle_sets)
                _, magnitudes = np.frexp(frequencies.take(_counter_indices(shingles)))
                keys = magnitudes.astype(np.uint64) << 56 | chain(shingles, salts) >> 8
                prefixes = _select_prefixes(
                    keys, list(map(len, shingle_sets)), 100 - self.percent
                )
                yield (
                    batch.drop_columns("text")
                    .append_column(
                        "other_prefixes",
                        pa.array(
                            prefix.astype(np.uint32).tobytes() for prefix in prefixes
                        ),
                    )
                    .append_column(
                        "shingles",
                        pa.array(shingle_set.tobytes() for shingle_set in shingle_sets),
                    )
                )

        return df.mapInArrow(
            add_shingle_columns,
            f"{df.drop('text').schema.toDDL()}, other_prefixes binary, shingles binary",
        )

    def read_prefixes(self, other_prefixes: bytes) -> list[frozenset[int]]:
        keys = np.frombuffer(other_prefixes, np.uint32)
        return (
            [frozenset(prefix) for prefix in keys.reshape(self.orders - 1, -1).tolist()]
            if len(keys)
            else []
        )

    def similarity(self, left: bytes, right: bytes) -> float | None:
        """Return the Jaccard similarity of two full shingle sets, or None if it is below the threshold."""
        combined = np.sort(np.frombuffer(left + right, np.uint64))
        overlap = int(np.count_nonzero(combined[1:] == combined[:-1]))
        return (
            overlap / (len(combined) - overlap)
            if 100 * overlap >= self.percent * (len(combined) - overlap)
            else None
        )

    def frequencies(self, df: DataFrame) -> np.ndarray:
        """Estimate each shingle's document frequency over all rows with a fixed-size counting sketch.

        Estimation errors only make the ordering less selective. The join is exact under any ordering.
        """

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counters = np.zeros(_NUM_COUNTERS, np.uint32)
            for batch in arrays.split_text_batches(batches):
                shingles = np.concatenate(self.sets(batch["text"]))
                np.add.at(counters, _counter_indices(shingles), np.uint32(1))
            yield _serialize_nonempty_slices(counters.reshape(_NUM_SLICES, -1))

        def merge_counters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(int)
            for batch in batches:
                for slice_id, counters in zip(
                    batch["slice"].to_pylist(), batch["counters"]
                ):
                    totals[slice_id] += np.frombuffer(
                        counters.as_buffer(), np.uint32
                    ).astype(np.int64)
            for slice_id, total in totals.items():
                saturated = total.clip(0, 2**32 - 1).astype(np.uint32)
                yield pa.record_batch(
                    {"slice": [slice_id], "counters": [saturated.tobytes()]}
                )

        schema = "slice long, counters binary"
        merged = (
            df.select("text")
            .mapInArrow(count_shingles, schema)
            .repartition("slice")
            .mapInArrow(merge_counters, schema)
        )
        sketch = np.zeros((_NUM_SLICES, _NUM_COUNTERS // _NUM_SLICES), np.uint32)
        for slice_id, counters in merged.collect():
            sketch[slice_id] = np.frombuffer(counters, np.uint32)
        return np.minimum(sketch.ravel() - sketch.min(), 2 ** (63 - _HASH_BITS) - 1)


def _counter_indices(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (_NUM_COUNTERS - 1)


def _select_prefixes(
    keys: np.ndarray, sizes: list[int], percent: int
) -> list[np.ndarray]:
    """Return each set's ``size * percent // 100 + 1`` smallest keys along the last axis."""
    keys_by_set = np.split(keys, np.cumsum(sizes)[:-1], axis=-1)
    return [
        np.sort(set_keys)[..., : size * percent // 100 + 1]
        for set_keys, size in zip(keys_by_set, sizes)
    ]


def _serialize_nonempty_slices(slices: np.ndarray) -> pa.RecordBatch:
    slice_ids = np.flatnonzero(slices.any(axis=1))
    return pa.record_batch(
        {
            "slice": slice_ids,
            "counters": pa.array([slices[i].tobytes() for i in slice_ids], pa.binary()),
        }
    )
