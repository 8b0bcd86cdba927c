"""N-best SentencePiece encoding and decoding. Both run map-side, without a shuffle.

A text can be split between any two bytes that are never adjacent in a vocabulary piece. Its lattice therefore
decomposes into short chunks, mostly words, and each distinct chunk is segmented once per batch. A text's n best paths
can differ from the best only in the n - 1 chunks with the cheapest alternatives, so only those are searched.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    concat,
    make_valid_utf8,
    posexplode,
    reverse,
    size,
    struct,
    transform,
)

from tickloom.llm import arrays
from tickloom.llm.corpus import select_texts
from tickloom.llm.lattice import Lattice, is_utf8_continuation
from tickloom.llm.pieces import COST_SCALE, Vocabulary

N_BEST = 4

_LATTICE_BATCH_BYTES = 2 << 20
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "piece_ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = """
    doc_id long, n_pieces long, piece_ids array<int>, score double,
    alternatives array<struct<score: double, edits: array<struct<start: int, end: int, piece_ids: array<int>>>>>,
    round_trip boolean
"""


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = N_BEST) -> DataFrame:
    """Return the ``n_best`` most likely segmentations of each row's full text, or all of them if there are fewer.

    Texts are not normalised, so encoding is lossless. A null text is treated as empty and has one segmentation with
    no pieces. Ties prefer longer pieces towards the end. Document ids are passed through, and empty input gives
    empty output. With a BPE model, the best path may differ from the one its merge rules would produce.

    Returns:
        doc_id; the best segmentation's n_pieces, ``piece_ids`` and ``score`` (its natural log probability);
        the next best as ``alternatives``, each with its score and the edits that replace ``piece_ids[start:end]``;
        and ``round_trip``, which is true if decoding ``piece_ids`` reproduces the text.
    """
    if n_best < 1:
        raise ValueError("at least one segmentation must be asked for")
    return select_texts(docs).mapInArrow(
        partial(_encode_batches, vocabulary=vocabulary, n_best=n_best), _ENCODED_SCHEMA
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode the output of ``encode`` to one row per segmentation: doc_id, zero-based ``rank``, score and piece_ids."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit["start"]),
            edit["piece_ids"],
            F.slice(ids, edit["end"] + 1, size(ids)),
        )

    def expand_alternative(alternative: Column) -> Column:
        ids = aggregate(reverse(alternative["edits"]), "piece_ids", apply_edit)
        return struct(alternative["score"].alias("score"), ids.alias("piece_ids"))

    ranked = concat(
        array(struct("score", "piece_ids")),
        transform("alternatives", expand_alternative),
    )
    return encoded.select("doc_id", posexplode(ranked).alias("rank", "path")).select(
        "doc_id", "rank", "path.*"
    )


def decode(piece_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text.

    Null arrays and control pieces decode to the empty string, out-of-vocabulary ids map to the unknown piece, and
    byte pieces that are not valid UTF-8 become U+FFFD.
    """

    @arrow_udf("binary")
    def spell(id_lists: pa.Array) -> pa.Array:
        batch_slices = arrays.slice_by_size(
            np.diff(arrays.flatten_lists(id_lists)[1]), _LATTICE_BATCH_BYTES
        )
        return pa.concat_arrays(
            [vocabulary.spell(id_lists[batch_slice]) for batch_slice in batch_slices]
        )

    return make_valid_utf8(spell(piece_ids).cast("string"))


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, n_best: int
) -> Iterator[pa.RecordBatch]:
    transitions = vocabulary.transitions()
    for batch in arrays.split_text_batches(batches, _LATTICE_BATCH_BYTES):
        yield _encode_batch(batch, vocabulary, transitions, n_best)


def _encode_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, transitions: np.ndarray, n_best: int
) -> pa.RecordBatch:
    distinct_chunks, chunk_ids, offsets = _dictionary_encode_chunks(
        batch["text"], vocabulary
    )
    lattice = Lattice(*arrays.flatten_bytes(distinct_chunks), vocabulary, transitions)
    best_ids, piece_offsets = arrays.flatten_lists(
        arrays.build_list_column(lattice.pieces, lattice.piece_bounds).take(chunk_ids)
    )
    piece_ids = arrays.build_list_column(best_ids, piece_offsets[offsets])
    costs = np.diff(arrays.sizes_to_offsets(lattice.costs[chunk_ids])[offsets])
    alternatives = [
        _find_alternative_paths(
            lattice, chunk_ids[start:end], piece_offsets[start:], cost, n_best - 1
        )
        for start, end, cost in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), costs.tolist()
        )
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_pieces": np.diff(piece_offsets[offsets]),
            "piece_ids": piece_ids,
            "score": -costs / COST_SCALE,
            "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
            "round_trip": pc.equal(
                vocabulary.spell(piece_ids), batch["text"].cast(pa.binary())
            ),
        }
    )


def _dictionary_encode_chunks(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into chunks and return the distinct chunks, the chunk id sequence, and each text's offsets into it."""
    data, offsets = arrays.flatten_bytes(texts)
    if vocabulary.adds_space:
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + arrays.sizes_to_offsets(has_text)
    is_boundary = np.ones(len(data) + 1, bool)
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_boundary[1:-1] = ~(
        vocabulary.joined.take(byte_pairs) | is_utf8_continuation(data[1:])
    )
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = arrays.build_binary_column(data, chunk_offsets).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_offsets, offsets),
    )


def _find_alternative_paths(
    lattice: Lattice,
    chunk_ids: np.ndarray,
    piece_offsets: np.ndarray,
    cost: int,
    k: int,
) -> list[tuple]:
    """Return up to ``k`` next-best paths for a text, given its best path's ``cost`` and per-chunk ``piece_offsets``."""
    if k == 0 or len(chunk_ids) == 0:
        return []
    regrets = lattice.regrets[chunk_ids]
    kth = min(k, len(regrets)) - 1
    candidates = np.flatnonzero(regrets <= np.partition(regrets, kth)[kth])
    positions = np.sort(candidates[np.argsort(regrets[candidates], kind="stable")[:k]])
    (best_cost, best_path), *alternatives = islice(
        lattice.paths(chunk_ids[positions]), k + 1
    )
    edit_starts = (piece_offsets[positions] - piece_offsets[0]).tolist()
    return [
        (
            -(cost + alt_cost - best_cost) / COST_SCALE,
            [
                (start, start + len(old), new)
                for start, old, new in zip(edit_starts, best_path, alt_path)
                if new != old
            ],
        )
        for alt_cost, alt_path in alternatives
    ]
