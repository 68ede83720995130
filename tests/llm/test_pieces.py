"""Test encoding and decoding against the sentencepiece library, using synthetic texts, some with invalid UTF-8."""

import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from phaselens.llm import queries
from phaselens.llm.piece_lattice import Segmenter
from phaselens.llm.piece_model import PieceModel
from phaselens.llm.pieces import decode_documents, encode_documents
from phaselens.llm.tables import PIECE_MODEL_FILENAME, read_piece_model, read_table
from tests.compare import assert_same_rows
from tests.llm.made_up import make_documents, with_clashing_columns
from tests.made_up import create_dataframe

FRAGMENTS = [
    " ",
    "     ",
    "\n",
    "a",
    "aaa",
    "the",
    "tion",
    "-",
    "====",
    "é",
    "日本",
    "😀",
    "▁",
    "\x00",
    "<s>",
    "1",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def model():
    return read_piece_model()


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILENAME)
    )


def write_model(
    path: Path, model_type: int, pieces: list[tuple[str, float, int]]
) -> str:
    """Write a SentencePiece model with a synthetic vocabulary of (piece, score, type) entries and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type)
        for piece, score, piece_type in [("<unk>", 0, 2), *pieces]
    )
    path.write_bytes(
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, bytes([3 << 3, model_type]))
    )
    return str(path)


@settings(deadline=None, max_examples=60)
@given(st.lists(TEXTS.map(str.encode) | st.binary(max_size=8), min_size=1, max_size=8))
def test_batch_encoding_matches_sentencepiece(segmenter, library, contents):
    assert segmenter.encode(contents).to_pylist() == [
        library.encode(content) for content in contents
    ]


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(5))
def test_random_vocabularies_with_tied_scores_and_unknown_characters(
    tmp_path, model_type, seed
):
    rng = random.Random(seed)
    pieces = sorted(
        {
            *"▁abé",
            *("".join(rng.choices("▁abé", k=rng.randint(2, 4))) for _ in range(80)),
        }
    )
    path = write_model(
        tmp_path / "made_up.model",
        model_type,
        [(piece, -rng.randint(1, 20), 1) for piece in pieces],
    )
    texts = ["".join(rng.choices(" aabbéxy", k=rng.randrange(60))) for _ in range(300)]
    encoded = Segmenter(PieceModel(path)).encode([text.encode() for text in texts])
    assert encoded.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(5))
def test_overlapping_user_defined_and_learned_pieces(tmp_path, model_type, seed):
    rng = random.Random(seed)
    user_defined = ["<a>", "<a><b>", "<b>", ">a", "▁<é"]
    sampled = {"".join(rng.choices("▁abé<>", k=rng.randint(2, 3))) for _ in range(90)}
    learned = sorted({*"▁abé<>", *sampled} - {*user_defined})
    pieces = [
        *((piece, 0, 4) for piece in user_defined),
        *((piece, -rng.randint(1, 20), 1) for piece in learned),
    ]
    path = write_model(tmp_path / "made_up.model", model_type, pieces)
    texts = [
        "".join(rng.choices([*" aabé<>x", *user_defined], k=rng.randrange(30)))
        for _ in range(300)
    ]
    encoded = Segmenter(PieceModel(path)).encode([text.encode() for text in texts])
    assert encoded.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)


@pytest.mark.parametrize(
    "model_type, kind", [(4, 1), (1, 5)], ids=["character model", "unused piece"]
)
def test_rejects_unsupported_models(tmp_path, model_type, kind):
    with pytest.raises(ValueError, match="made_up.model"):
        PieceModel(
            write_model(tmp_path / "made_up.model", model_type, [("a", -1, kind)])
        )


def test_sample_encoding_matches_sentencepiece(spark, small_dir, library):
    encoded = [
        (row.doc_id, library.encode(row.text))
        for row in read_table(spark, small_dir, "documents").collect()
    ]
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert_same_rows(queries.piece_ids(spark, small_dir).collect(), expected)


def test_edge_case_documents_round_trip(spark, awkward_rows, model):
    rows = [*awkward_rows, (-1, "a" * 300_000)]
    decoded_df = decode_documents(
        encode_documents(make_documents(spark, rows), model), model
    )
    assert_same_rows(
        decoded_df.collect(), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_flags_lossy_encoding(spark, model):
    encoded_df = encode_documents(
        make_documents(spark, [(1, "a▁b"), (2, " a b"), (3, None)]), model
    )
    assert_same_rows(
        encoded_df.select("doc_id", "lossless").collect(),
        [(1, False), (2, True), (3, True)],
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(15)
    id_sequences = [
        [rng.randrange(rng.choice([3, 270, 32_000])) for _ in range(rng.randrange(6))]
        for _ in range(500)
    ]
    df = create_dataframe(
        spark,
        [*enumerate(id_sequences), (-1, None), (-2, [None, -5, 2**40])],
        "doc_id bigint, ids array<bigint>",
    )
    expected = [
        *enumerate(map(library.decode, id_sequences)),
        (-1, ""),
        (-2, library.decode([0, 0, 0])),
    ]
    assert_same_rows(
        decode_documents(with_clashing_columns(df), model).collect(), expected
    )
