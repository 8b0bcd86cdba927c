import random
import struct
from collections import Counter, defaultdict
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import collect_row_counts, create_docs_df, make_edge_case_rows
from tickloom.llm.piece_encoding import decode, encode, explode_segmentations
from tickloom.llm.pieces import COST_SCALE, Vocabulary


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_unigram_model(path, byte_fallback: bool = True) -> str:
    """Write a SentencePiece model protobuf with synthetic pieces and scores, and return its path."""
    rng = random.Random(0)
    ngrams = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abé", repeat=size)
    ]
    normal_pieces = [*ngrams, "▁", *(f"▁{s}" for s in ngrams[::2]), "a▁b", "aß"]
    pieces = [
        ("<unk>", 0, 2),
        *((piece, -rng.uniform(2, 9), 1) for piece in normal_pieces),
    ]
    pieces += [(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)]
    piece_fields = (
        encode_proto_field(
            1,
            encode_proto_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )
        for text, score, piece_type in pieces
    )
    # Append the trainer spec (byte fallback) and the normaliser spec (preserve extra whitespace).
    path.write_bytes(
        b"".join(piece_fields)
        + encode_proto_field(2, bytes([0x98, 2, byte_fallback]))
        + encode_proto_field(3, b"\x20\x00")
    )
    return str(path)


def collect_ranked_segmentations(encoded) -> dict[int, list]:
    segmentations = defaultdict(list)
    for row in explode_segmentations(encoded).collect():
        segmentations[row.doc_id].append(row)
    return segmentations


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def test_n_best_matches_sentencepiece_library(spark, tmp_path):
    path = write_unigram_model(tmp_path / "unigram.model")
    rng = random.Random(1)
    processor = SentencePieceProcessor(model_file=path)
    vocabulary = Vocabulary.load(path)
    rows = [(i, "".join(rng.choices("aabbé ", k=i))) for i in range(1, 80)]
    actual = collect_ranked_segmentations(
        encode(create_docs_df(spark, rows), vocabulary, 6)
    )
    for doc_id, text in rows:
        expected = [
            sum(map(processor.get_score, ids))
            for ids in processor.nbest_encode_as_ids(text, 6)
        ]
        assert [row.score for row in actual[doc_id]] == pytest.approx(
            expected, abs=1e-3
        )
        rescored = [
            sum(map(processor.get_score, row.piece_ids)) for row in actual[doc_id]
        ]
        assert rescored == pytest.approx(expected, abs=1e-3)
        assert len({tuple(row.piece_ids) for row in actual[doc_id]}) == len(expected)
        assert {processor.decode(row.piece_ids) for row in actual[doc_id]} == {text}


def test_n_best_matches_brute_force_with_ties(spark, vocabulary):
    costs = dict(
        zip(
            vocabulary.spellings.filter(vocabulary.is_text).to_pylist(),
            vocabulary.costs[vocabulary.is_text],
        )
    )

    def enumerate_costs(data: bytes) -> list[int]:
        prefixes = [data[:n] for n in range(1, len(data) + 1) if data[:n] in costs]
        return (
            [
                costs[prefix] + suffix_cost
                for prefix in prefixes
                for suffix_cost in enumerate_costs(data[len(prefix) :])
            ]
            if data
            else [0]
        )

    rows = list(
        enumerate(
            [
                "the the the the",
                "unbelievable",
                "aaaaaaaaaaaa",
                "I",
                "a   b, 12",
                "größer",
            ]
        )
    )
    actual = collect_ranked_segmentations(
        encode(create_docs_df(spark, rows, 1), vocabulary, 12)
    )
    for doc_id, text in rows:
        expected = sorted(enumerate_costs(f" {text}".encode()))[:12]
        assert [-row.score * COST_SCALE for row in actual[doc_id]] == expected
        assert [
            vocabulary.costs[row.piece_ids].sum() for row in actual[doc_id]
        ] == expected
        assert len({tuple(row.piece_ids) for row in actual[doc_id]}) == len(expected)


def test_all_segmentations_round_trip_for_edge_cases(spark, vocabulary):
    rows = make_edge_case_rows() + [
        (1, " lead"),
        (2, "<s> <0x41> \U0010ffff"),
        (3, "\n"),
    ]
    encoded = encode(create_docs_df(spark, rows), vocabulary)
    assert collect_row_counts(encoded, "doc_id", "round_trip") == Counter(
        (doc_id, True) for doc_id, _ in rows
    )
    decoded = explode_segmentations(encoded).withColumn(
        "text", decode("piece_ids", vocabulary)
    )
    assert set(collect_row_counts(decoded, "doc_id", "text")) == {
        (doc_id, text or "") for doc_id, text in rows
    }


def test_decode_handles_null_control_and_invalid_ids(spark, vocabulary):
    utf8_lead_byte_id = int(vocabulary.byte_pieces[0xC3])
    ids = spark.createDataFrame(
        [[None], [[]], [[1, 2]], [[-1, None, 10**6]], [[utf8_lead_byte_id]]],
        "ids array<int>",
    )
    decoded = ids.coalesce(1).select(decode("ids", vocabulary))
    assert [row[0] for row in decoded.collect()] == ["", "", "", " ⁇ " * 3, "�"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode(create_docs_df(spark, []), vocabulary).count() == 0


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        Vocabulary.load(
            write_unigram_model(tmp_path / "plain.model", byte_fallback=False)
        )
