"""Test token counting, encoding and decoding against the SentencePiece library."""

import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from holdfast.llm import jobs, sentence_pieces
from holdfast.llm.piece_vocabulary import Vocabulary
from holdfast.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from holdfast.llm.token_counts import (
    TokenCounter,
    aggregate_token_counts,
    with_token_count,
)
from holdfast.llm.tokens import resolve_tokenizer_path
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import documents, make_edge_case_documents

# Piece types defined by the SentencePiece model file format.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6

# Synthetic user-defined symbols that overlap with each other and with normal pieces.
SYMBOLS = [
    "<m>",
    "<m><m>",
    "<m>a",
    "bbbbb",
    "aaaab",
    "aaaaaaaaaa",
    "é=",
    "ꙮ",
    "ing▁a",
    "\n",
]


def encode_proto_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def encode_piece_entry(piece, score, piece_type):
    return encode_proto_field(
        1,
        encode_proto_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
    )


def make_unigram_model(byte_fallback, seed=0, unit=1):
    """Serialise a synthetic unigram model with frequent score ties and no standalone "c" piece."""
    rng = random.Random(seed)
    words = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("abc", repeat=length)
    ]
    normal_pieces = ["▁", "▁▁", "a", "b", *rng.sample(words, 45)]
    normal_pieces += [f"▁{word}" for word in words[:9]]
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(piece, -rng.randint(1, 4) * unit, NORMAL) for piece in normal_pieces]
    entries = [encode_piece_entry(*piece) for piece in pieces]
    trainer_spec = encode_proto_field(2, bytes([0x18, 1, 0x98, 0x02, byte_fallback]))
    return (
        b"".join(entries)
        + trainer_spec
        + encode_proto_field(3, encode_proto_field(1, b"identity") + bytes([0x20, 0]))
    )


@pytest.fixture(scope="module")
def bpe_model():
    return resolve_tokenizer_path(jobs.PIECE_MODEL)


@pytest.mark.parametrize("kind", ["bpe", "unigram", "unigram with bytes"])
def test_encode_count_and_decode_match_sentencepiece(
    kind, bpe_model, tmp_path, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "_CHARACTERS_AT_ONCE", 19)
    (tmp_path / "model").write_bytes(make_unigram_model(byte_fallback="bytes" in kind))
    model_path = bpe_model if kind == "bpe" else str(tmp_path / "model")
    reference = SentencePieceProcessor(model_file=model_path)
    vocabulary = Vocabulary(model_path)
    encode = PieceEncoder(vocabulary)
    decode = PieceDecoder(vocabulary)
    count_tokens = TokenCounter(vocabulary)
    fragments = st.sampled_from(
        [*"aaabbbcc  \n.=0é😀ꙮ▁", "the", "ing", " " * 9, "aaaa"]
    )

    @settings(max_examples=250, deadline=None, database=None)
    @given(
        st.lists(st.lists(fragments, max_size=60).map("".join) | st.text(), min_size=1)
    )
    def check(texts):
        expected = reference.encode(texts)
        token_ids = encode(pa.array(texts))
        assert token_ids.to_pylist() == expected
        assert count_tokens(pa.array(texts)).to_pylist() == list(map(len, expected))
        assert decode(token_ids).to_pylist() == list(map(reference.decode, expected))

    check()


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_user_defined_symbol_segmentation_matches_sentencepiece(
    kind, bpe_model, tmp_path
):
    rng = random.Random(3)
    symbol_entries = b"".join(
        encode_piece_entry(piece, 0, USER_DEFINED) for piece in SYMBOLS
    )
    base_model = (
        Path(bpe_model).read_bytes()
        if kind == "bpe"
        else make_unigram_model(byte_fallback=True)
    )
    (tmp_path / "model").write_bytes(base_model + symbol_entries)
    model_path = str(tmp_path / "model")
    reference = SentencePieceProcessor(model_file=model_path)
    vocabulary = Vocabulary(model_path)
    fragments = [*"aabbc  =é<m>", "the", "ing", "aaaa", "bbbb", *SYMBOLS]
    texts = ["".join(rng.choices(fragments, k=i % 12)) for i in range(3_000)]
    expected = reference.encode(texts)
    token_ids = PieceEncoder(vocabulary)(pa.array(texts))
    scores = dict(zip(vocabulary.ids, vocabulary.scores))
    for actual_ids, expected_ids in zip(token_ids.to_pylist(), expected):
        # Symbol score bonuses are fractional, so SentencePiece's rounding may break ties differently.
        actual_score, expected_score = (
            sum(scores.get(token_id, 0) for token_id in path)
            for path in (actual_ids, expected_ids)
        )
        assert (
            actual_ids == expected_ids
            or kind == "unigram"
            and abs(actual_score - expected_score) < 1e-6
        )
    assert TokenCounter(vocabulary)(pa.array(texts)).to_pylist() == list(
        map(len, expected)
    )
    assert PieceDecoder(vocabulary)(token_ids).to_pylist() == list(
        map(reference.decode, expected)
    )


@pytest.mark.parametrize("unit", [0.1, 1.3, 2.7183])
def test_token_counts_match_sentencepiece_tie_rounding_on_long_texts(unit, tmp_path):
    (tmp_path / "model").write_bytes(make_unigram_model(byte_fallback=False, unit=unit))
    model_path = str(tmp_path / "model")
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("aaabbbc é", k=length)) for length in [*range(400), 300_000]
    ]
    texts.append("".join(rng.choices("aaabbbc", k=150_000)))
    expected = SentencePieceProcessor(model_file=model_path).encode(texts)
    assert TokenCounter(Vocabulary(model_path))(pa.array(texts)).to_pylist() == list(
        map(len, expected)
    )


def test_edge_case_documents_round_trip_with_correct_token_counts(spark, bpe_model):
    (docs_df, rows), reference = make_edge_case_documents(
        spark
    ), SentencePieceProcessor(model_file=bpe_model)
    result_df = decode_pieces(
        encode_pieces(with_token_count(docs_df, bpe_model), bpe_model), bpe_model
    )
    expected = [
        (doc_id, reference.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert_rows(
        result_df.select("doc_id", "ids", "n_tokens", "decoded", "score"),
        [
            (doc_id, token_ids, len(token_ids), text, "mine")
            for doc_id, token_ids, text in expected
        ],
    )


def test_decode_handles_control_tokens_truncated_utf8_and_invalid_ids(spark, bpe_model):
    reference = SentencePieceProcessor(model_file=bpe_model)
    truncated_utf8_ids = [
        reference.piece_to_id(f"<0x{byte:02X}>") for byte in "😀".encode()[:3]
    ]
    id_sequences = [
        None,
        [],
        [1, *reference.encode("hi"), 2],
        truncated_utf8_ids,
        [None, -1, 10**6],
    ]
    decoded_df = decode_pieces(
        make_df(spark, "n int, ids array<int>", [*enumerate(id_sequences)]), bpe_model
    )
    expected = [
        "",
        "",
        "hi",
        reference.decode(truncated_utf8_ids),
        reference.decode([0, 0, 0]),
    ]
    assert_rows(decoded_df.drop("ids"), enumerate(expected))


def test_empty_input_produces_no_tokens(spark, bpe_model):
    assert encode_pieces(documents(spark, []), bpe_model).collect() == []
    assert_rows(
        aggregate_token_counts(with_token_count(documents(spark, []), bpe_model), []),
        [(0, 0, None)],
    )


def test_tokenization_jobs_match_sentencepiece(
    spark, small_data, small_texts, bpe_model
):
    reference = SentencePieceProcessor(model_file=bpe_model)
    token_ids_by_doc = {
        doc_id: reference.encode(text) for doc_id, text in small_texts.items()
    }
    counts_df = jobs.count_document_tokens(spark, small_data).select(
        "doc_id", "n_tokens"
    )
    assert_rows(
        counts_df,
        [(doc_id, len(token_ids)) for doc_id, token_ids in token_ids_by_doc.items()],
    )
    assert_rows(
        jobs.tokenize_documents(spark, small_data),
        [
            (doc_id, token_ids, len(token_ids), True)
            for doc_id, token_ids in token_ids_by_doc.items()
        ],
    )
