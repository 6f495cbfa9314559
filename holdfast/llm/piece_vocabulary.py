"""The vocabulary of a SentencePiece model file and its tokenizer's segmentation rules.

A unigram model picks the segmentation with the highest total score. Ties go to the longest last
piece.

A BPE model's scores only rank its merges, so maximising their sum would not match its tokenizer.
BPE produces the unique segmentation in which every pair of adjacent pieces stays separate when
encoded in isolation. The same search therefore applies, with all other transitions forbidden.

In a unigram model, a user-defined symbol gets a bonus instead of a score. A BPE model splits on
these symbols first, using leftmost-longest matching, and merges only the text between them.
"""

import io
import math
import re
from collections.abc import Callable, Iterator
from functools import cache, cached_property, lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from holdfast.llm.texts import split_words

SPACE = "▁"

# Pieces are identified by their index in ``Vocabulary.pieces``. These sentinels represent the
# absence of a piece and an out-of-vocabulary character.
NO_PIECE, UNKNOWN = -1, -2

# The tokenizer scores an out-of-vocabulary character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# The tokenizer scores a user-defined symbol this much for each byte after the first.
_SYMBOL_BONUS = 0.1

# Protobuf field numbers of a piece and its type, and the enum value of the user-defined type.
_PIECE_FIELD, _TYPE_FIELD, _USER_DEFINED = 1, 3, 4
# Field size in bytes for each of the two fixed-width protobuf wire types.
_FIXED_WIRE_TYPE_BYTES = {1: 8, 5: 4}

_PAIR_CACHE_SIZE = 2**18


class Vocabulary:
    """A SentencePiece vocabulary. Loaded on the driver, so executors do not need the model file."""

    def __init__(self, model_path: str) -> None:
        model_proto = Path(model_path).read_bytes()
        self.model = model = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = range(model.get_piece_size())
        self.ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        self.pieces = model.id_to_piece(self.ids)
        self.byte_ids = sorted(filter(model.is_byte, ids), key=model.id_to_piece)
        self.is_unigram = _supports_nbest(model)
        self._symbols = frozenset(
            map(model.id_to_piece, _read_user_defined_ids(model_proto))
        )
        scores = dict(zip(self.pieces, model.get_score(self.ids)))
        min_score = min(
            score for piece, score in scores.items() if piece not in self._symbols
        )
        self.unknown_score = float(np.float32(min_score - _UNKNOWN_PENALTY))
        for symbol in self._symbols:
            scores[symbol] = float(
                np.float32(_SYMBOL_BONUS * (len(symbol.encode()) - 1))
            )
        self.scores = list(scores.values())

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split texts at boundaries no piece spans; return words and text offsets."""
        normalised = map(self.model.normalize, texts.to_pylist())
        if self.is_unigram or not self._symbols:
            return split_words(pa.array(normalised, pa.string()), self._word_starts)
        parts = list(map(self._any_symbol.split, normalised))
        words, offsets = split_words(
            pa.array(chain(*parts), pa.string()), self._word_starts
        )
        return words, offsets[np.cumsum([0, *map(len, parts)])]

    @cached_property
    def forbids(self) -> Callable[[int, int], bool] | None:
        """A predicate for forbidden transitions between pieces, or None if all are allowed."""
        if self.is_unigram:
            return None
        merger = _BpeMerger(self.pieces, self.scores, self._symbols)
        return lru_cache(_PAIR_CACHE_SIZE)(merger.would_join)

    @cached_property
    def _any_symbol(self) -> re.Pattern:
        longest_first = sorted(self._symbols, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    @cached_property
    def _stops_at_spaces(self) -> bool:
        cross_word_pattern = re.compile(f"[^{SPACE}]{SPACE}")
        return SPACE in self.pieces and not any(
            map(cross_word_pattern.search, self.pieces)
        )

    @cached_property
    def _stops_between(self) -> np.ndarray:
        """A mask of byte pairs that end in an ASCII token and do not occur in any piece."""
        is_boundary = np.zeros((256, 256), bool)
        is_boundary[:, :128] = [
            bool(self.byte_ids) or chr(byte) in self.pieces for byte in range(128)
        ]
        piece_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, self.pieces)), np.uint8
        )
        is_boundary[piece_bytes[:-1], piece_bytes[1:]] = False
        return is_boundary

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark boundaries before runs of spaces and between characters not adjacent in any piece."""
        is_start = np.zeros(len(data), bool)
        if self._stops_at_spaces:
            byte0, byte1, byte2 = SPACE.encode()
            is_start[:-2] = (
                (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
            )
            is_start[3:] &= ~is_start[:-3]
        is_start[1:] |= self._stops_between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_start


def _read_user_defined_ids(model_proto: bytes) -> list[int]:
    """Parse user-defined symbol ids from the model file, as the library does not expose them."""
    pieces = (
        value
        for field, value in _iter_protobuf_fields(model_proto)
        if field == _PIECE_FIELD
    )
    symbol_flags = (
        (_TYPE_FIELD, _USER_DEFINED) in _iter_protobuf_fields(piece) for piece in pieces
    )
    return [piece_id for piece_id, is_symbol in enumerate(symbol_flags) if is_symbol]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a Protocol Buffers message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        yield field, (
            stream.read(_FIXED_WIRE_TYPE_BYTES.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )


def _supports_nbest(model: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding, which only unigram models do."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


class _BpeMerger:
    """Simulates BPE, which merges the highest-scoring adjacent pair, taking the leftmost on ties."""

    def __init__(
        self, pieces: list[str], scores: list[float], user_symbols: frozenset[str]
    ) -> None:
        self._pieces = pieces
        self._scores = dict(zip(pieces, scores))
        self._whole = user_symbols
        self._stages = cache(self._stages_of)

    def would_join(self, left: int, right: int) -> bool:
        """Return whether BPE on the concatenated pieces yields anything but those two pieces."""
        if right >= 0 and self._stages(right)[-1][0] != self._pieces[right]:
            return True
        if left < 0 or right < 0:
            return False
        left_stages = iter(self._stages(left))
        right_stages = iter(self._stages(right))
        (_, last, left_score), (first, _, right_score) = next(left_stages), next(
            right_stages
        )
        while True:
            boundary_score = self._scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return True
            if right_score > left_score:
                first, _, right_score = next(right_stages)
            elif left_score > -math.inf:
                _, last, left_score = next(left_stages)
            else:
                return False

    def _stages_of(self, piece_idx: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each BPE stage of a piece."""
        piece = self._pieces[piece_idx]
        symbols = [piece] if piece in self._whole else list(piece)
        stages = []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            stages.append(
                (symbols[0], symbols[-1], best_score := max(scores, default=-math.inf))
            )
            if best_score == -math.inf:
                return stages
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
