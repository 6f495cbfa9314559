"""SentencePiece token counting with a count-only Viterbi search that never materializes tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. A forward dynamic programming pass
tracks the best path's score, token count and last piece at each position, with no backtracking.

SentencePiece accumulates unigram scores over the whole text in float32, so tie-breaking between
paths depends on the preceding words. The search reproduces this rounding.
"""

import heapq
import math
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.piece_vocabulary import NO_PIECE, UNKNOWN, Vocabulary
from holdfast.llm.texts import WordCache, make_text_udf

# SentencePiece resets its cumulative score to zero once the magnitude exceeds this value.
_MAX_SCORE_SUM = 100_000.0
_SIGNIFICAND_BITS = 24

_SEARCH_CACHE_SIZE = 2**18


def with_token_count(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full text's best segmentation.

    See ``piece_vocabulary`` for tie-breaking. An out-of-vocabulary character counts as one token
    per UTF-8 byte; without byte fallback, a run of them counts as one token. Null or empty text has
    0 tokens. Rows are processed independently, so duplicates and all other columns are preserved.
    """
    counter = TokenCounter(Vocabulary(model_path))
    return docs.withColumn(
        "n_tokens", make_text_udf(docs.sparkSession, counter, "long")(text_col)
    )


def aggregate_token_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return document count, total tokens and maximum tokens per group, including null keys."""
    return counts_df.groupBy(*by).agg(
        F.count("*").alias("documents"),
        F.zeroifnull(F.sum("n_tokens")).alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )


class _BestPath(NamedTuple):
    """A word's token count, final cumulative score and upper bound on the score change in it."""

    pieces: int
    total: float
    reach: int


class TokenCounter:
    """Arrow UDF kernel for ``with_token_count``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = self._vocabulary.words(texts)
        if self._vocabulary.is_unigram:
            words_by_text = (
                words[start:stop].to_pylist() for start, stop in pairwise(offsets)
            )
            return pa.array(map(self._count_in_turn, words_by_text), pa.int64())
        cumulative_counts = np.append(
            0, np.cumsum(self._memo(words).to_numpy(), dtype=np.int64)
        )
        return pa.array(np.diff(cumulative_counts[offsets]))

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._count_apart)

    def _count_apart(self, words: pa.Array) -> pa.Array:
        """Count each word's tokens independently, as BPE segmentation ignores preceding words."""
        return pa.array(
            [self._search(word, 0.0).pieces for word in words.to_pylist()], pa.int32()
        )

    def _count_in_turn(self, words: list[str]) -> int:
        """Count one text's tokens sequentially, carrying the cumulative score across words."""
        cached_search = self._remembered
        count = 0
        total = 0.0
        for word in words:
            start_score = _rounding_equivalent_sum(
                total, cached_search(word, 0.0).reach
            )
            path = (
                self._search(word, total)
                if start_score == total
                else cached_search(word, start_score)
            )
            count = count + path.pieces
            total = total - start_score + path.total
        return count

    @cached_property
    def _remembered(self) -> Callable[[str, float], _BestPath]:
        return lru_cache(_SEARCH_CACHE_SIZE)(self._search)

    @cached_property
    def _automaton(self) -> Automaton:
        automaton = Automaton()
        vocabulary = self._vocabulary
        for piece_id, (piece, score) in enumerate(
            zip(vocabulary.pieces, vocabulary.scores)
        ):
            automaton.add_word(piece, (piece_id, len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self._vocabulary.pieces if len(piece) == 1)

    def _matches(self, word: str) -> Iterable[tuple[int, tuple[int, int, float]]]:
        """Return ``(end, (piece_id, length, score))`` matches by end index, longest first."""
        known_matches = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return known_matches
        unknown = UNKNOWN, 1, self._vocabulary.unknown_score
        oov_matches = (
            (i, unknown) for i, char in enumerate(word) if char not in self._alphabet
        )
        return heapq.merge(known_matches, oov_matches, key=itemgetter(0))

    def _search(self, word: str, start_score: float) -> _BestPath:
        forbids = self._vocabulary.forbids
        has_byte_fallback = bool(self._vocabulary.byte_ids)
        paths = [(start_score, 0, NO_PIECE)] + [(-math.inf, 0, NO_PIECE)] * len(word)
        # Per-position baselines reproduce SentencePiece's score resets; the buffer, its rounding.
        baseline = 0.0
        baselines = []
        float32_buffer = array("f", [0])
        for end, (piece_id, length, score) in self._matches(word):
            if end == len(baselines):
                if _MAX_SCORE_SUM < abs(paths[end][0] - baseline) < math.inf:
                    baseline = paths[end][0]
                baselines.append(baseline)
            total, count, prev_id = paths[start := end + 1 - length]
            float32_buffer[0] = total - baselines[start] + score
            total = float32_buffer[0] + baselines[start]
            # Update only on a strictly better score, so ties go to the longest final piece.
            if total > paths[end + 1][0] and not (
                forbids and forbids(prev_id, piece_id)
            ):
                n_tokens = 1
                if piece_id == UNKNOWN:
                    n_tokens = (
                        len(word[end].encode())
                        if has_byte_fallback
                        else prev_id != UNKNOWN
                    )
                paths[end + 1] = total, count + n_tokens, piece_id
        max_delta = max(
            abs(total - start_score) for total, _, _ in paths if total > -math.inf
        )
        return _BestPath(
            paths[-1][1], paths[-1][0] - baseline, math.ceil(max_delta) + len(word)
        )


def _rounding_equivalent_sum(total: float, max_delta: int) -> float:
    """Return a canonical cumulative score that rounds like ``total`` during a word's search.

    Between consecutive powers of two, rounding depends only on the sum's least significant bit.
    If a change of up to ``max_delta`` could leave that interval, ``total`` is returned unchanged.
    """
    next_power_of_two = 2.0 ** math.frexp(total)[1]
    lower_bound = next_power_of_two / 2 + max_delta
    if lower_bound < -total < min(next_power_of_two, _MAX_SCORE_SUM) - max_delta:
        return (
            math.fmod(total, 2 * next_power_of_two / 2**_SIGNIFICAND_BITS) - lower_bound
        )
    return total
