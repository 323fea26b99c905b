"""Test that batched Viterbi encoding matches SentencePiece token IDs and that decoding restores the text."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gridclime.llm import pieces, queries
from gridclime.llm.piece_vocabulary import PieceVocabulary
from gridclime.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    check_edge_case_output,
    documents,
    in_order,
    make_edge_case_documents,
)


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary) -> pieces.PieceCodec:
    return pieces.PieceCodec(vocabulary)


@pytest.fixture(scope="module")
def library(vocabulary) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=vocabulary.serialized)


def test_encode_matches_sentencepiece_on_random_piece_sequences(codec, library):
    rng = random.Random(0)
    fragments = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, 32_000)
    ] + list(" \n😀\0") * 500
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(10_000)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_on_tied_merges_and_long_words(codec, library):
    texts = [char * count + "x" for char in " -=a." for count in range(50)] + [
        "ab" * 3_000,
        "漢字" * 20_000,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=100)
@given(
    st.lists(st.text(st.characters(codec="utf-8", exclude_characters="▁")), min_size=1)
)
def test_arbitrary_text_round_trips(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts)
    assert codec.decode(token_ids).to_pylist() == texts


def _encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def test_unigram_model_selects_most_likely_segmentation(tmp_path):
    # Build a synthetic protobuf model: the unknown piece, followed by pieces with random log probabilities.
    rng = random.Random(1)
    known_pieces = {
        "▁",
        *"abc",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=n % 4 + 1))
            for n in range(80)
        ),
    }
    entries = [
        _encode_protobuf_field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", rng.uniform(-9, -1))
        for piece in sorted(known_pieces)
    ]
    model = b"".join(
        _encode_protobuf_field(1, entry)
        for entry in [_encode_protobuf_field(1, b"<unk>") + b"\x18\x02", *entries]
    )
    (path := tmp_path / "unigram.model").write_bytes(model)

    vocabulary = PieceVocabulary.load(path)
    library = SentencePieceProcessor(model_proto=model)
    texts = [
        "".join(rng.choices("aaabbbccc ?", k=rng.randrange(25))) for _ in range(500)
    ]
    for actual_ids, expected_ids in zip(
        pieces.PieceCodec(vocabulary).encode(pa.array(texts)).to_pylist(),
        library.encode(texts),
    ):
        assert vocabulary.scores[actual_ids].sum() == pytest.approx(
            vocabulary.scores[expected_ids].sum()
        )
        assert library.decode(actual_ids) == library.decode(expected_ids)


def test_edge_case_rows_round_trip_and_preserve_columns(spark, vocabulary, library):
    encoded_df = make_edge_case_documents(spark).withColumn(
        "ids", pieces.encode("text", vocabulary)
    )
    actual = check_edge_case_output(
        encoded_df.withColumn("back", pieces.decode("ids", vocabulary)), "ids", "back"
    )
    assert actual == [
        (None if text is None else library.encode(text), text)
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        documents(spark, []).select(pieces.encode("text", vocabulary)).collect() == []
    )


def test_decode_handles_control_tokens_invalid_ids_and_malformed_utf8(
    spark, vocabulary, library
):
    word_ids = library.encode("word")
    id_sequences = [
        [1, *word_ids, 2],
        [*word_ids, None, 32_000, -1],
        [library.piece_to_id("<0xC3>")],
        [],
        None,
    ]
    df = create_local_df(
        spark, list(enumerate(id_sequences)), "doc_id long, ids array<int>"
    )
    decoded = in_order(df.withColumn("text", pieces.decode("ids", vocabulary)), "text")
    assert decoded == ["word", "word" + " ⁇ " * 3, "�", "", None]


def test_piece_ids_query_matches_sentencepiece(spark, tiny_dir, library):
    texts = in_order(queries.read_corpus_table(spark, tiny_dir), "text")
    rows = queries.piece_ids(spark, tiny_dir).toArrow().sort_by("doc_id").to_pylist()
    assert [row["token_ids"] for row in rows] == library.encode(texts)
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )
