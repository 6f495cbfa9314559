"""Encode text with a ``tokenizers`` file into binary values of little-endian unsigned token ids.

Most words in a corpus repeat, so texts are split at boundaries that no token can span, and only
uncached words are sent to the tokenizer.
"""

import os
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from holdfast.llm.texts import WordCache, to_binary_array, split_words, make_text_udf

_WORD_BATCH_SIZE = 4096

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Every non-ASCII whitespace character starts with one of these four bytes in UTF-8.
_STARTS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])

# If per-word and whole-text encoding give different ids for this text, the word cache is disabled.
_PROBE_TEXT = "It's a test, e.g. of U.S. prices...  \n\n  def f(x):\n\treturn x.y,z   Élan.com 12 ok"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def with_token_ids(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_bytes: int = 4,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``ids``: the full text's token ids without special tokens, then ``end_id``.

    Each id takes ``id_bytes`` bytes. Null or empty text yields only ``end_id``. The tokenizer
    file is read on the driver, so executors do not need a copy.
    """
    encoder = Encoder.from_file(tokenizer_path, end_id, id_bytes)
    return docs.withColumn(
        "ids", make_text_udf(docs.sparkSession, encoder, "binary")(text_col)
    )


class Encoder:
    """Arrow UDF kernel for ``with_token_ids``."""

    def __init__(self, tokenizer_json: str, end_id: int, id_bytes: int) -> None:
        max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        if max_id >= 256**id_bytes:
            raise ValueError(f"Id {max_id} does not fit in {id_bytes} bytes")
        self._definition = tokenizer_json
        self._end_id = end_id
        self._type = f"<u{id_bytes}"

    @classmethod
    def from_file(cls, path: str, end_id: int, id_bytes: int) -> "Encoder":
        """Create an encoder from a tokenizer JSON file."""
        return cls(Path(path).read_text("utf-8"), end_id, id_bytes)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._memo:
            words, offsets = split_words(texts, self._word_starts)
            encoded = self._memo(words)
        else:
            encoded = self._encode(texts)
            offsets = np.arange(len(texts) + 1)
        offsets = encoded.offsets.to_numpy()[offsets]
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], self._end_id)
        return to_binary_array(
            ids.astype(self._type, copy=False), offsets + np.arange(len(offsets))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache | None:
        probe = pa.array([" a ".join([_PROBE_TEXT, *self._added_tokens, "z"])])
        ids_by_word = self._encode(split_words(probe, self._word_starts)[0])
        return (
            WordCache(self._encode)
            if ids_by_word.values == self._encode(probe).values
            else None
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        ids = [
            encoding.ids
            for batch in batched(texts.to_pylist(), _WORD_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _word_starts(self, text_bytes: np.ndarray) -> np.ndarray:
        """Mark spaces and newlines before visible characters, and periods and commas after letters.

        Whitespace before an added token ends a text segment, so it is not split.
        """
        can_start_word = _STARTS_VISIBLE.copy()
        is_start = np.zeros(len(text_bytes), bool)
        can_start_word[[token.encode()[0] for token in self._added_tokens]] = False
        current = text_bytes[:-1]
        following = text_bytes[1:]
        is_start[:-1] = (
            (current == ord(" ")) | (current == ord("\n"))
        ) & can_start_word[following]
        is_start[1:] |= (
            (following == ord(".")) | (following == ord(","))
        ) & _IS_LETTER[current]
        return is_start
