"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document. Each segment holds a few megabytes of whole documents with consecutive
word positions, and stores one posting list per term. Building requires no shuffle, and the segment size bounds
the posting list of even the most frequent term. A search shuffles only the posting lists of its query terms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    translate,
    xxhash64,
)

from tickloom.llm import arrays
from tickloom.llm.corpus import ROW_KEY, ROW_KEY_SCHEMA, select_keyed_texts
from tickloom.llm.storage import write_table
from tickloom.llm.words import LETTERS_AND_DIGITS, Words
from tickloom.sources.files import Location

SEGMENT_BYTES = 4 << 20
BLOCK_BYTES = 32 << 20

_CANDIDATE_BATCH_SIZE = 1 << 20
# Each row is either a term with its delta-encoded positions (32-bit integers) or a document's metadata.
_INDEX_SCHEMA = f"segment long, term string, gaps binary, {ROW_KEY_SCHEMA}, first_word long, n_words long"
_MATCHES_SCHEMA = (
    "segment long, first_word long, doc_id long, phrase_id long, start long, end long"
)


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. Open an existing one with ``PositionalIndex(spark.read.parquet(path))``."""

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> Self:
        """Index all words into the new directory ``path``. Each row is a separate document, regardless of its id."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment_id = TaskContext.get().partitionId() << 32
            for segment_id, batch in enumerate(
                arrays.split_text_batches(batches, segment_bytes), first_segment_id
            ):
                yield from _build_segment(segment_id, batch).to_batches()

        return cls(
            write_table(
                select_keyed_texts(docs).mapInArrow(index_partition, _INDEX_SCHEMA),
                Location(docs.sparkSession, path),
            )
        )

    def documents(self) -> DataFrame:
        """Return each document with its ``n_words``, keyed within the index by ``segment`` and ``first_word``."""
        return self.rows.filter("n_words IS NOT NULL").select(
            "segment", "first_word", *ROW_KEY, "n_words"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Find all occurrences of ``phrases`` (phrase_id, terms). Empty phrases never match.

        Args:
            slop: how many positions past its expected one each term after the first may appear. 0 is an exact match.
            block_bytes: approximate size of each block of phrases sent to the segments.

        Returns:
            The document's segment, first_word and doc_id, the phrase_id, and the match's ``start`` and
            exclusive ``end`` as word offsets within the document.
        """
        phrases = phrases.filter("size(terms) > 0").selectExpr(
            "CAST(phrase_id AS LONG)", "terms"
        )
        (total_bytes,) = phrases.selectExpr(
            "zeroifnull(sum(octet_length(array_join(terms, '')) + 8L * size(terms)))"
        ).first()
        num_blocks = max(1, math.ceil(total_bytes / block_bytes))
        block_id = pmod(xxhash64("phrase_id", "terms"), lit(num_blocks))
        block_matches = [
            self._search_block(phrases.filter(block_id == i), slop)
            for i in range(num_blocks)
        ]
        return reduce(DataFrame.union, block_matches)

    def _search_block(self, block: DataFrame, slop: int) -> DataFrame:
        phrases = _Phrases.of(block.toArrow())
        # Document rows have a null term. Keep them by joining on the empty string, which is never a real term.
        query_terms = block.selectExpr(
            "explode(array_append(terms, '')) AS wanted"
        ).distinct()
        index_rows = self.rows.join(
            broadcast(query_terms), expr("coalesce(term, '') = wanted"), "left_semi"
        )
        return index_rows.groupBy("segment").applyInArrow(
            lambda rows: _Segment(rows, phrases).matches(slop), _MATCHES_SCHEMA
        )


def _build_segment(segment_id: int, batch: pa.RecordBatch) -> pa.Table:
    words = Words.split(batch["text"], LETTERS_AND_DIGITS)
    encoded_terms = words.spellings().dictionary_encode()
    # Skip one position after each document so that empty documents also get a unique first_word.
    word_positions = np.arange(len(words)) + arrays.offsets_to_range_ids(words.bounds)
    posting_keys = np.sort(
        encoded_terms.indices.to_numpy().astype(np.int64) << 32 | word_positions
    )
    positions = posting_keys.astype("<i4")
    offsets = arrays.find_run_offsets(posting_keys >> 32)
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    postings = {
        "term": encoded_terms.dictionary.view(pa.string()),
        "gaps": arrays.build_binary_column(gaps, 4 * offsets),
    }
    documents = {
        **{key: batch[key] for key in ROW_KEY},
        "first_word": words.bounds[:-1] + np.arange(len(batch)),
        "n_words": words.counts,
    }
    rows = pa.concat_tables(
        [pa.table(postings), pa.table(documents)], promote_options="default"
    )
    return rows.add_column(0, "segment", pa.array(np.full(len(rows), segment_id)))


@dataclass(frozen=True)
class _Phrases:
    """Dictionary-encoded phrases. Phrase ``ids[i]`` has the terms ``vocabulary[terms[bounds[i]:bounds[i + 1]]]``."""

    ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        terms, offsets = arrays.flatten_lists(table["terms"].combine_chunks())
        encoded_terms = terms.fill_null("").dictionary_encode()
        return cls(
            table["phrase_id"].combine_chunks(),
            encoded_terms.dictionary,
            encoded_terms.indices.to_numpy(),
            offsets,
        )


class _Segment:
    """A segment's documents and its posting lists for the query terms."""

    def __init__(self, rows: pa.Table, phrases: _Phrases):
        self._phrases = phrases
        self._documents = rows.filter(rows["term"].is_null()).sort_by("first_word")
        posting_lists = rows.select(["gaps"]).append_column(
            "term", pc.index_in(rows["term"], phrases.vocabulary)
        )
        posting_lists = posting_lists.drop_null().sort_by("term")
        data, offsets = arrays.flatten_bytes(posting_lists["gaps"].combine_chunks())
        term_ids = posting_lists["term"].to_numpy().astype(np.int64)
        sizes = np.diff(offsets) // 4
        prefix_sums = arrays.sizes_to_offsets(data.view("<i4"))
        # Pack all posting lists into one sorted array, with the term id in the upper 32 bits of each key.
        keys = prefix_sums[1:] + np.repeat(
            (term_ids << 32) - prefix_sums[offsets[:-1] // 4], sizes
        )
        self._postings = np.append(keys, np.iinfo(np.int64).max)
        self._list_bounds = np.searchsorted(
            keys, np.arange(len(phrases.vocabulary) + 1) << 32
        )

    def matches(self, slop: int) -> pa.Table:
        phrases = self._phrases
        frequencies = np.diff(self._list_bounds)[phrases.terms]
        min_frequencies = np.minimum.reduceat(frequencies, phrases.bounds[:-1])
        candidates = np.flatnonzero(min_frequencies > 0)
        batches = list(
            arrays.slice_by_size(
                min_frequencies[candidates] * (slop + 1), _CANDIDATE_BATCH_SIZE
            )
        ) or [slice(0)]
        return pa.concat_tables(
            self._intersect(candidates[batch], frequencies, slop) for batch in batches
        )

    def _intersect(
        self, phrase_indices: np.ndarray, frequencies: np.ndarray, slop: int
    ) -> pa.Table:
        """Generate candidate starts from each phrase's rarest term, then filter by each term, rarest first."""
        first_slots = self._phrases.bounds[phrase_indices]
        lengths = np.diff(self._phrases.bounds)[phrase_indices]
        bounds = arrays.sizes_to_offsets(lengths)
        slots = arrays.expand_ranges(first_slots, lengths)
        slots = slots[
            np.lexsort((frequencies[slots], arrays.offsets_to_range_ids(bounds)))
        ]
        term_ids = self._phrases.terms[slots].astype(np.int64)
        offsets = slots - np.repeat(first_slots, lengths)

        sizes = frequencies[slots[bounds[:-1]]]
        postings = self._postings[
            arrays.expand_ranges(self._list_bounds[term_ids[bounds[:-1]]], sizes)
        ]
        candidate_starts = (
            (postings & 0xFFFFFFFF)
            - np.repeat(offsets[bounds[:-1]], sizes)
            - np.arange(slop + 1)[:, None]
        )
        candidate_keys = (
            np.repeat(np.arange(len(phrase_indices)), sizes) << 32
        ) + candidate_starts
        phrase, start = np.divmod(
            arrays.distinct(candidate_keys[candidate_starts >= 0]), 1 << 32
        )

        end = start + 1
        for step in range(lengths.max(initial=0)):
            slot = bounds[phrase] + np.minimum(step, lengths[phrase] - 1)
            expected = (term_ids[slot] << 32) + start + offsets[slot]
            distance = (
                self._postings[np.searchsorted(self._postings, expected)] - expected
            )
            matched = np.flatnonzero(distance <= np.where(offsets[slot] == 0, 0, slop))
            phrase, start = phrase[matched], start[matched]
            end = np.maximum(
                end[matched], start + offsets[slot[matched]] + distance[matched] + 1
            )

        documents = self._documents.take(
            np.searchsorted(self._documents["first_word"].to_numpy(), start, "right")
            - 1
        )
        first_word = documents["first_word"].to_numpy()
        matches = {
            **{name: documents[name] for name in ("segment", "first_word", "doc_id")},
            "phrase_id": self._phrases.ids.take(phrase_indices[phrase]),
            "start": start - first_word,
            "end": end - first_word,
        }
        return pa.table(matches).filter(
            matches["end"] <= documents["n_words"].to_numpy()
        )
