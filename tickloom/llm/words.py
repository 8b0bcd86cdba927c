"""Tokenize a batch of texts without allocating a Python object per word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import build_binary_column, flatten_bytes
from tickloom.llm.hashing import range_hashes

# Lookup tables marking which byte values belong to a word. Non-ASCII bytes always do.
NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_bytes: bytes = NOT_WHITESPACE, lower: bool = True
    ) -> Self:
        """Split texts into maximal runs of ``word_bytes``. ``lower`` lowercases ASCII letters only."""
        data, text_bounds = flatten_bytes(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        is_word_byte = np.frombuffer(raw.translate(word_bytes), bool)
        is_boundary = np.ones(len(raw) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        return cls(
            np.frombuffer(raw, np.uint8),
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends - self.starts)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        gaps_and_words = build_binary_column(self.data, offsets)
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))
