"""An array-backed SentencePiece vocabulary for piece lookup and decoding on executors."""

import os
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tickloom.llm import arrays

DEFAULT_MODEL = "piece_bpe_32k.model"
# Costs are negative log probabilities in fixed point, so sums and tie comparisons are exact.
COST_SCALE = 1 << 20

# SentencePiece's whitespace marker, surface form of the unknown piece, and penalty for unknown text.
_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """
    Attributes:
        spellings: the decoded bytes of each piece.
        is_text: whether each piece is a normal piece rather than a control, unknown or byte piece.
        byte_pieces: the byte-fallback piece id for each byte value, used for out-of-vocabulary characters.
        adds_space: whether the model prepends a space (the dummy prefix) to every text.
        branches: trie edges for the normal pieces. The edge into node ``i + 1`` is ``branches[i] = 256 * parent + byte``.
        node_pieces: the id of the piece that ends at each trie node, or -1.
        joined: at index ``256 * a + b``, whether any piece contains byte ``a`` immediately followed by ``b``.
    """

    spellings: pa.Array
    costs: np.ndarray
    is_text: np.ndarray
    byte_pieces: np.ndarray
    unknown: int
    adds_space: bool
    branches: np.ndarray
    node_pieces: np.ndarray
    joined: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Read a model file that has byte fallback; by default ``DEFAULT_MODEL`` in the folder ``$TOKENIZER_DIR``.

        A unigram model's scores are used as they are. A BPE model's are only merge ranks, and are turned
        into probabilities by Zipf's law. Only the application needs the file; the tasks get the arrays.
        """
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        piece_ids = range(model.get_piece_size())
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_pieces)):
            raise ValueError(
                "the model has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        is_text = np.array(
            [
                not any(check(piece_id) for check in special_checks)
                for piece_id in piece_ids
            ]
        )
        surface_forms = [
            (
                model.id_to_piece(p).replace(_SPACE_MARK, " ").encode()
                if is_text[p]
                else b""
            )
            for p in piece_ids
        ]
        branches, node_pieces, byte_pair_mask = _build_trie(surface_forms)
        surface_forms[model.unk_id()] = _UNKNOWN_SURFACE.encode()
        for byte, piece_id in enumerate(byte_pieces):
            surface_forms[piece_id] = bytes([byte])
        return cls(
            spellings=pa.array(surface_forms),
            costs=_scores_to_costs(
                np.array([model.get_score(piece_id) for piece_id in piece_ids]), is_text
            ),
            is_text=is_text,
            byte_pieces=np.array(byte_pieces, np.int32),
            unknown=model.unk_id(),
            adds_space=model.normalize("a").startswith(_SPACE_MARK),
            branches=branches,
            node_pieces=node_pieces,
            joined=byte_pair_mask,
        )

    def transitions(self) -> np.ndarray:
        """Return the trie's transition table, mapping ``256 * node + byte`` to the next node, or 0 if none."""
        table = np.zeros(
            256 * len(self.node_pieces), np.min_scalar_type(len(self.node_pieces))
        )
        table[self.branches] = np.arange(1, len(self.node_pieces))
        return table

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes. Null and out-of-range ids decode as the unknown piece."""
        ids, offsets = arrays.flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.costs)), ids, self.unknown)
        data, piece_offsets = arrays.flatten_bytes(self.spellings.take(ids))
        offsets = piece_offsets[offsets]
        starts = offsets[:-1][np.diff(offsets) > 0]
        first_pieces = ids[np.searchsorted(piece_offsets, starts, "right") - 1]
        dummy_prefixes = starts[
            self.adds_space & self.is_text[first_pieces] & (data[starts] == ord(" "))
        ]
        return arrays.build_binary_column(
            np.delete(data, dummy_prefixes),
            offsets - np.searchsorted(dummy_prefixes, offsets),
        )


def _scores_to_costs(scores: np.ndarray, is_text: np.ndarray) -> np.ndarray:
    text_scores = scores[is_text]
    if np.array_equal(text_scores, np.round(text_scores)):
        ranks = np.argsort(np.argsort(-text_scores, kind="stable")) + 1
        text_scores = -np.log(ranks * np.sum(1 / ranks))
    log_probabilities = np.full(len(scores), text_scores.min() - _UNKNOWN_PENALTY)
    log_probabilities[is_text] = text_scores
    return np.round(-log_probabilities * COST_SCALE).astype(np.int64)


def _build_trie(
    surface_forms: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    children, piece_by_node = {}, {}
    for piece_id, surface in enumerate(surface_forms):
        node = 0
        for byte in surface:
            node = children.setdefault(256 * node + byte, len(children) + 1)
        piece_by_node[node] = piece_id
    node_pieces = [-1, *(piece_by_node.get(node, -1) for node in children.values())]
    byte_pair_mask = np.zeros(256 * 256, bool)
    byte_pair_mask[
        [256 * a + b for surface in surface_forms for a, b in zip(surface, surface[1:])]
    ] = True
    return np.array(list(children)), np.array(node_pieces, np.int32), byte_pair_mask
