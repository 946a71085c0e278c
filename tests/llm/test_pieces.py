"""Tests for SentencePiece encoding and decoding against the reference library."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gridseries.llm.batches import Ragged
from gridseries.llm.jobs import document_pieces, read_tokenizer_file
from gridseries.llm.piece_vocabulary import PieceVocabulary, to_code_points
from gridseries.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from gridseries.llm.suffix_array import find_occurrences
from gridseries.llm.words import WordCache
from gridseries.sources.output import create_small_dataframe
from tests.helpers import read_table, collect_sorted_rows
from tests.llm.corpus import collect_by_id, documents


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary(read_tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(vocabulary) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=vocabulary.model)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> PieceEncoder:
    return PieceEncoder(vocabulary)


def encode_texts(encoder: PieceEncoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Manually serialize a unigram model protobuf with the given pieces and scores."""

    def encode_field(field_number: int, data: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(data)]) + data

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    return (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


@given(
    st.text("ab😀", max_size=200),
    st.lists(st.text("ab😀z", max_size=40) | st.text("a", max_size=70), min_size=1),
)
def test_suffix_array_finds_every_occurrence(text, patterns):
    text = "a" * 70 + text if len(text) % 2 else text
    actual = find_occurrences(
        to_code_points(text),
        Ragged.of_lengths(to_code_points("".join(patterns)), list(map(len, patterns))),
    )
    expected = [
        (pos, n)
        for pos in range(len(text))
        for n, p in enumerate(patterns)
        if p and text.startswith(p, pos)
    ]
    assert sorted(zip(*(array.tolist() for array in actual))) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text(" ▁=-.\nthein") | st.text(" a", min_size=30), min_size=1
    )
)
def test_bpe_ids_match_library_for_arbitrary_text(encoder, library, texts):
    assert encode_texts(encoder, texts) == library.encode(texts)


def test_bpe_ids_match_library_for_repeated_chars_and_concatenated_pieces(
    encoder, library
):
    rng = random.Random(0)
    texts = [
        char * count + suffix
        for char in " =-*."
        for count in range(70)
        for suffix in ("", "the")
    ]
    texts += [
        "".join(library.id_to_piece(rng.sample(range(259, 32000), 5))).replace("▁", "")
        for _ in range(5000)
    ]
    assert encode_texts(encoder, texts) == library.encode(texts)


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(1)
    pieces = [
        "▁",
        *"abc",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=n % 3 + 2))
            for n in range(30)
        ),
    ]
    model = build_unigram_model({piece: -rng.randint(64, 640) / 64 for piece in pieces})
    texts = [
        "".join(rng.choices("aabbcc  xé", k=rng.randint(0, 40))) for _ in range(500)
    ]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert encode_texts(PieceEncoder(PieceVocabulary(model)), texts) == expected


def test_word_cache_encodes_correctly_when_full():
    cache = WordCache(Ragged.of_texts, max_bytes=64)
    rng = random.Random(2)
    for _ in range(20):
        texts = Ragged.of_texts(
            pa.array(["".join(rng.choices("ab ", k=length)) for length in (40, 0, 7)])
        )
        ids = cache.encode(texts, texts.values == ord(" "))
        assert np.array_equal(ids.values, texts.values) and np.array_equal(
            ids.offsets, texts.offsets
        )


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "\0😀 梦\r\n  x ",
        "long word " * 100_000,
        "a" * 5000,
    ]
    docs = documents(spark, texts, [0, 1, 2, 3, 3, None, 6, 7]).selectExpr(
        "*", "text AS original", "1 AS ids"
    )
    rows = decode_pieces(encode_pieces(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    assert all(
        row.text == (row.original or "") and row.ids == library.encode(row.text)
        for row in rows
    )


def test_decoding_matches_library_for_edge_case_ids(spark, vocabulary, library):
    valid_ids = [[], [1, 272, 272, 2], [0, 272], [243, 272], [28705, 272]]
    df = create_small_dataframe(
        spark,
        enumerate([*valid_ids, None, [None, 99999]]),
        "doc_id int, ids array<int>",
    )
    expected = [*map(library.decode, valid_ids), "", library.decode([0, 0])]
    assert collect_by_id(decode_pieces(df, vocabulary), "text") == dict(
        enumerate(expected)
    )


def test_handles_empty_input(spark, vocabulary):
    assert decode_pieces(
        encode_pieces(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_job_encodes_every_document(spark, medium_dir, library):
    docs = read_table(medium_dir, "documents").sort_by("doc_id")
    expected = zip(docs["doc_id"].to_pylist(), library.encode(docs["text"].to_pylist()))
    assert collect_sorted_rows(document_pieces(spark, medium_dir)) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    ]
