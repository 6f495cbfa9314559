import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm.texts import WordCache
from holdfast.llm.tokens import Encoder, resolve_tokenizer_path, with_token_ids
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_documents

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sAé1!\x85\xa0",
    "\N{EM SPACE}",
    "\N{COMBINING TILDE}",
    "<|endoftext|>",
]


def assert_matches_tokenizer(encoder, tokenizer, texts):
    actual_ids = [
        np.frombuffer(packed_ids, "<u2").tolist()
        for packed_ids in encoder(pa.array(texts)).to_pylist()
    ]
    assert actual_ids == [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    encoder = Encoder(tokenizer_json, end_id=7, id_bytes=2)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @example(["\n\n", ".", "a\n\n<|endoftext|>"])
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def check(texts):
        assert_matches_tokenizer(encoder, tokenizer, texts)

    check()
    assert_matches_tokenizer(encoder, tokenizer, EDGE_CASE_TEXTS[1:])


def test_add_prefix_space_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(tokenizer_config)
    assert_matches_tokenizer(
        Encoder(tokenizer_json, 7, 2), Tokenizer.from_str(tokenizer_json), ["a.\nb"]
    )


def test_edge_case_documents_are_encoded_with_trailing_eos_token(
    spark, word_tokenizer, plain_ids
):
    docs_df, rows = make_edge_case_documents(spark)
    assert_rows(
        with_token_ids(docs_df, word_tokenizer, end_id=7).select("doc_id", "ids"),
        [
            (doc_id, np.array([*plain_ids(text), 7], "<u4").tobytes())
            for doc_id, text in rows
        ],
    )


def test_encoder_rejects_insufficient_id_width(word_tokenizer):
    with pytest.raises(ValueError, match="does not fit"):
        Encoder(Path(word_tokenizer).read_text("utf-8"), end_id=0, id_bytes=1)


@pytest.mark.parametrize(("max_bytes", "computed"), [(10**6, "abc"), (0, "abca")])
def test_word_cache_recomputes_only_after_eviction(max_bytes, computed):
    cache_misses = []

    def to_upper(words):
        cache_misses.extend(words.to_pylist())
        return pa.compute.utf8_upper(words)

    cache = WordCache(to_upper, max_bytes)
    for words in ("aba", "bcb", "ac"):
        assert cache(pa.array(list(words))).to_pylist() == list(words.upper())
    assert "".join(cache_misses) == computed
