"""SentencePiece encoding using a batched NumPy Viterbi search, and the matching decoder.

Distinct words of equal length are stacked into a matrix and processed one character at a time. At
each position, the hashes of all substrings ending there are looked up in the sorted piece keys, and
a single argmax over piece lengths gives every word's best score and backpointer.

Scores are summed exactly. The reference tokenizer uses single precision, so it may choose a
different path when two paths of a unigram model are tied or nearly tied.
"""

import codecs
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql_text import quoted
from holdfast.llm.piece_vocabulary import NO_PIECE, SPACE, UNKNOWN, Vocabulary
from holdfast.llm.texts import (
    WordCache,
    code_points,
    prepare_workers,
    raw_bytes,
    splitmix64_mix,
    make_text_udf,
)

_CHARACTERS_AT_ONCE = 2**14

# Number of leading hash bits used to index the sorted keys and the transition cache.
_HASH_INDEX_BITS = 19

# The tokenizer replaces each byte of an invalid sequence, while Python replaces the whole sequence.
_REPLACE_BYTES = "holdfast.replace_bytes"
codecs.register_error(
    _REPLACE_BYTES, lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
)


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add or replace ``ids`` with the best segmentation of the full text, without control tokens.

    See ``piece_vocabulary`` for tie-breaking. Out-of-vocabulary characters are encoded as UTF-8
    bytes; without byte fallback, each run of them becomes one unknown id. Null or empty text has no
    ids. Rows are encoded independently, so duplicate rows and all other columns are preserved.
    """
    encoder = PieceEncoder(Vocabulary(model_path))
    return docs.withColumn(
        "ids", make_text_udf(docs.sparkSession, encoder, "array<int>")(text)
    )


def decode_pieces(rows: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from an array of token ids.

    The result is the model-normalised text, with U+2581 replaced by a space. Control ids are
    skipped, and null or out-of-range ids are treated as unknown. A null array decodes to "".
    """
    prepare_workers(rows.sparkSession)
    decoder = rows.sparkSession.sparkContext.broadcast(
        PieceDecoder(Vocabulary(model_path))
    )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder.value(id_lists)

    return rows.withColumn("decoded", decode(F.col(quoted(ids))))


class PieceEncoder:
    """Arrow kernel for ``encode_pieces`` that converts texts to token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        lengths = np.array([len(piece) for piece in vocabulary.pieces])
        self._longest = int(lengths.max())
        padded = "".join(piece.ljust(self._longest) for piece in vocabulary.pieces)
        keys = np.zeros(len(lengths), np.uint64)
        for pos, column in enumerate(code_points(padded).reshape(-1, self._longest).T):
            keys = np.where(pos < lengths, _extend_hashes(keys, column), keys)
        self._pieces = np.argsort(keys)
        self._keys = keys[self._pieces]
        prefixes = (
            np.arange(2**_HASH_INDEX_BITS, dtype=np.uint64) << 64 - _HASH_INDEX_BITS
        )
        self._first_key_from = np.searchsorted(self._keys[:-1], prefixes).astype(
            np.int32
        )
        # The last two entries correspond to the sentinel indices UNKNOWN and NO_PIECE.
        self._scores = np.append(vocabulary.scores, [vocabulary.unknown_score, -np.inf])
        self._ids = np.append(vocabulary.ids, [vocabulary.model.unk_id(), 0])
        self._lengths = np.append(lengths, [1, 0])

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = self._vocabulary.words(texts)
        encoded = self._memo(words)
        return pa.ListArray.from_arrays(encoded.offsets.take(offsets), encoded.values)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.to_pylist()
        chars = code_points("".join(words))
        lengths = np.fromiter(map(len, words), int)
        offsets = np.append(0, np.cumsum(lengths))
        path = np.full(len(chars), NO_PIECE, np.int32)
        for length in np.unique(lengths):
            starts = offsets[:-1][lengths == length]
            step = max(_CHARACTERS_AT_ONCE // length, 1)
            for i in range(0, len(starts), step):
                positions = starts[i : i + step] + np.arange(length)[:, None]
                path[positions] = self._best_paths(chars[positions])
        return self._as_ids(path, chars, offsets)

    def _best_paths(self, chars: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each position, given one word per matrix column."""
        length, num_words = chars.shape
        word_idx = np.arange(num_words)
        # Row ``pos + k`` holds the best path preceding the k-th longest piece ending at ``pos``.
        best_scores = np.zeros((self._longest + length, num_words))
        backpointers = np.full(best_scores.shape, NO_PIECE, np.int32)
        for start in range(0, length, _CHARACTERS_AT_ONCE):
            overlap = min(start, self._longest)
            lattice = self._matches(
                chars[start - overlap : start + _CHARACTERS_AT_ONCE]
            )[overlap:]
            for pos, (pieces, scores) in enumerate(
                zip(lattice, self._scores[lattice]), start
            ):
                row = pos + self._longest
                scores += best_scores[pos:row]
                if self._vocabulary.forbids:
                    matches = np.flatnonzero(pieces != NO_PIECE)
                    transitions = backpointers[pos:row].take(matches), pieces.take(
                        matches
                    )
                    scores.put(matches[self._are_forbidden(*transitions)], -np.inf)
                best_idx = scores.argmax(axis=0), word_idx
                best_scores[row], backpointers[row] = scores[best_idx], pieces[best_idx]

        path = np.full(chars.shape, NO_PIECE, np.int32)
        pos = np.full(num_words, length - 1)
        while word_idx.size:
            path[pos, word_idx] = pieces = backpointers[pos + self._longest, word_idx]
            pos = pos - self._lengths[pieces]
            pos, word_idx = pos[pos >= 0], word_idx[pos >= 0]
        return path

    def _matches(self, chars: np.ndarray) -> np.ndarray:
        """Build the piece lattice, indexed by end position, length (longest first) and word."""
        length, num_words = chars.shape
        lattice = np.full((length, self._longest, num_words), NO_PIECE, np.int32)
        hashes = np.zeros((length + 1, num_words), np.uint64)
        for size in range(1, min(length, self._longest) + 1):
            hashes = _extend_hashes(hashes[:-1], chars[size - 1 :])
            key_idx = self._first_key_from[_hash_to_index(hashes)]
            needs_search = self._keys[key_idx] < hashes
            key_idx[needs_search] = np.searchsorted(
                self._keys[:-1], hashes[needs_search]
            )
            is_piece = self._keys[key_idx] == hashes
            fallback = UNKNOWN if size == 1 else NO_PIECE
            lattice[size - 1 :, -size] = np.where(
                is_piece, self._pieces[key_idx], fallback
            )
        return lattice

    @cached_property
    def _recent_steps(self) -> np.ndarray:
        """Cache of transitions, each packed into an int64 with the lowest bit set if forbidden."""
        return np.zeros(2**_HASH_INDEX_BITS, np.int64)

    def _are_forbidden(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return a mask of forbidden transitions, querying the vocabulary only on cache misses."""
        keys = (previous.astype(np.int64) - UNKNOWN + 1 << 32) + 2 * (pieces - UNKNOWN)
        slots = _hash_to_index(splitmix64_mix(keys.view(np.uint64)))
        cached = self._recent_steps[slots]
        if (misses := np.flatnonzero(cached >> 1 != keys >> 1)).size:
            _, first_idx, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            uncached = (
                previous[misses[first_idx]].tolist(),
                pieces[misses[first_idx]].tolist(),
            )
            forbidden = np.fromiter(map(self._vocabulary.forbids, *uncached), bool)
            self._recent_steps[slots[misses]] = cached[misses] = (
                keys[misses] + forbidden[inverse]
            )
        return cached & 1 == 1

    def _as_ids(
        self, path: np.ndarray, chars: np.ndarray, word_offsets: np.ndarray
    ) -> pa.Array:
        is_unknown = path == UNKNOWN
        counts = (path != NO_PIECE).astype(np.int32)
        oov_chars = chars[is_unknown]
        byte_ids = np.array(self._vocabulary.byte_ids)
        if byte_ids.size:
            counts[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], oov_chars, "right"
            )
        else:
            follows_unknown = np.append(False, is_unknown)
            follows_unknown[word_offsets] = False
            counts[is_unknown & follows_unknown[:-1]] = 0
        ids = np.repeat(self._ids[path], counts).astype(np.int32)
        if byte_ids.size:
            oov_bytes = np.frombuffer(
                oov_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[np.repeat(is_unknown, counts)] = byte_ids[oov_bytes]
        offsets = np.append(0, np.cumsum(counts))[word_offsets].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids)


def _hash_to_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _HASH_INDEX_BITS).view(np.int64)


def _extend_hashes(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Return the 64-bit string hashes after appending one character to each string."""
    return splitmix64_mix(hashes + chars + np.uint64(1))


class PieceDecoder:
    """Arrow kernel for ``decode_pieces`` that converts token ids to texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        model = vocabulary.model
        token_bytes = [b""] * model.get_piece_size()
        for token_id, piece in zip(vocabulary.ids, vocabulary.pieces):
            token_bytes[token_id] = piece.encode()
        for byte, token_id in enumerate(vocabulary.byte_ids):
            token_bytes[token_id] = bytes([byte])
        self._unknown = model.unk_id()
        token_bytes[self._unknown] = model.decode([self._unknown]).encode()
        self._spellings = pa.array(token_bytes)
        self._prefix = model.normalize("a").removesuffix("a")

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        content, offsets = raw_bytes(self._spellings.take(ids))
        ends = offsets[np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
        texts = (
            bytes(part).decode(errors=_REPLACE_BYTES)
            for part in np.split(content, ends)[:-1]
        )
        decoded = [
            text.removeprefix(self._prefix).replace(SPACE, " ") for text in texts
        ]
        return pa.array(decoded, pa.string())
