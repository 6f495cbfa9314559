"""PII detection and redaction using validated regex patterns and a conditional random field (CRF).

Patterns detect PII with a fixed syntax. The CRF adds PII recognisable only by word shape and
context. Trained on the synthetic examples, it covers names, addresses, identity and account
numbers, spelled-out e-mail addresses, secrets, and phone and card numbers that lack a country code
or run into the next number. Both run in a single pass, without a shuffle.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql_text import quoted
from holdfast.llm.crf import OUTSIDE, PADDING, ChainModel
from holdfast.llm.pii_patterns import (
    PREFILTER_PATTERN,
    Span,
    is_card_number,
    is_phone_number,
    find_pattern_spans,
)
from holdfast.llm.stored_arrays import load_arrays, save_arrays
from holdfast.llm.texts import make_text_udf, sanitize_text
from holdfast.llm.word_shapes import WordBatch, extract_words

MAX_EXAMPLES = 5_000

# Labelled spans with more words than this are split into several for training.
_SPAN_WORDS = 12

# Extra checks for tagged spans whose validity cannot be inferred from word shape.
_VALIDATORS = {"card_number": is_card_number, "phone_number": is_phone_number}

_SLICE_BYTES = 2**20
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)

Example = tuple[str, Iterable[tuple[str, int, int]]]


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. Label ``n + 1`` maps to ``roles[n]``: (kind, position in span)."""

    roles: Sequence[tuple[str, int]]
    feature_numbers: dict[str, int]
    chain: ChainModel

    @classmethod
    def fit(cls, examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> "Tagger":
        """Train on sentences with ``text`` and ``spans`` (``kind``, ``start``, ``end``) columns.

        At most ``max_examples`` rows are used, sampled by hash. Null ``spans`` are treated as
        empty. A span that has a null field or shares a word with an earlier span is ignored. If
        there are no spans, the tagger adds nothing to the pattern matches.
        """
        is_valid = "s -> s.kind IS NOT NULL AND s.start < s.end"
        spans = F.expr(
            f"transform(filter(spans, {is_valid}), s -> struct(s.kind, s.start, s.end))"
        )
        cleaned = examples.select(
            sanitize_text("text").alias("text"), spans.alias("spans")
        )
        sample = cleaned.orderBy(F.xxhash64("text", "spans")).take(max_examples)
        return cls.from_examples([(text, spans or ()) for text, spans in sample])

    @classmethod
    def from_examples(cls, examples: Sequence[Example]) -> "Tagger":
        """Train on in-memory examples. See ``fit``."""
        words = extract_words([text for text, _ in examples])
        feature_names = sorted(
            {name for features in words.features for name in features}
        )
        feature_ids = {name: idx for idx, name in enumerate(feature_names)}

        non_padding, role_by_word = np.flatnonzero(words.types != PADDING), {}
        sentences = np.split(
            non_padding,
            np.searchsorted(words.text_no[non_padding], range(1, len(examples))),
        )
        for indices, (_, spans) in zip(sentences, examples):
            for kind, start, end in spans:
                span_indices = indices[
                    (words.start[indices] < end) & (words.end[indices] > start)
                ]
                if role_by_word.keys().isdisjoint(span_indices):
                    role_by_word |= {
                        idx: (kind, n % _SPAN_WORDS)
                        for n, idx in enumerate(span_indices)
                    }
        roles = sorted(set(role_by_word.values()))
        labels = np.full(len(words.types), OUTSIDE)
        labels[list(role_by_word)] = [
            roles.index(role) + 1 for role in role_by_word.values()
        ]

        positions = np.array([0, *(position for _, position in roles)])
        chain = ChainModel.fit(
            *_encode_word_features(words, feature_ids), labels, positions
        )
        return cls(roles, feature_ids, chain)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the tagger to ``path``."""
        metadata = {
            "kinds": [kind for kind, _ in self.roles],
            "features": list(self.feature_numbers),
        }
        save_arrays(spark, path, metadata | vars(self.chain))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tagger":
        """Load a tagger written by ``save``."""
        arrays = load_arrays(spark, path)
        roles = list(
            zip(arrays.pop("kinds").tolist(), arrays["positions"][1:].tolist())
        )
        feature_ids = {
            name: idx for idx, name in enumerate(arrays.pop("features").tolist())
        }
        return cls(roles, feature_ids, ChainModel(**arrays))

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans that the CRF predicts for each text."""
        spans_by_text = [[] for _ in texts]
        if not self.roles:
            return spans_by_text
        words = extract_words(texts)
        labels = self.chain.decode(*_encode_word_features(words, self.feature_numbers))
        for word_idx in np.flatnonzero(labels).tolist():
            spans = spans_by_text[words.text_no[word_idx]]
            end = int(words.end[word_idx])
            kind, position = self.roles[labels[word_idx] - 1]
            start = spans.pop().start if position else int(words.start[word_idx])
            spans.append(Span(kind, start, end, by_pattern=False))
        return spans_by_text


def detect_pii(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Add or replace ``spans`` (``kind``, ``start``, ``end``, ``by_pattern``), sorted by start.

    Offsets are code points in the full text, with ``end`` exclusive. All pattern matches are kept,
    even where kinds overlap; a tagged span contained in a match is dropped. Null or empty text has
    no spans. Rows are processed independently, so duplicates and all other columns pass through.
    """
    spans_udf = make_text_udf(
        docs.sparkSession, _PiiScanner(tagger).spans, _SPANS_SCHEMA, _SLICE_BYTES
    )
    return docs.withColumn("spans", spans_udf(text_col))


def redact_pii(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Text without spans, including null
    text, and all other columns are left unchanged.
    """
    redact_udf = make_text_udf(
        docs.sparkSession, _PiiScanner(tagger).redacted, "string", _SLICE_BYTES
    )
    return docs.withColumn(
        text_col, F.coalesce(redact_udf(text_col), F.col(quoted(text_col)))
    )


@dataclass(frozen=True)
class _PiiScanner:
    tagger: Tagger

    def spans(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in self._scan(texts)], pa.list_(_SPAN_ARROW_TYPE)
        )

    def redacted(self, texts: pa.Array) -> pa.Array:
        """Return redacted texts, or null where unchanged to avoid sending most back to the JVM."""
        results = [
            _redact(text, spans) if spans else None for text, spans in self._scan(texts)
        ]
        return pa.array(results, pa.string())

    def _scan(self, texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
        prefilter_mask = pc.match_substring_regex(
            texts, PREFILTER_PATTERN.pattern
        ).to_pylist()
        texts = texts.to_pylist()
        for text, may_match, tagged in zip(
            texts, prefilter_mask, self.tagger.tag(texts)
        ):
            matched = find_pattern_spans(text) if may_match else []
            tagged = [
                s
                for s in tagged
                if _VALIDATORS.get(s.kind, bool)(text[s.start : s.end])
            ]
            yield text, _merge_spans(matched, tagged) if tagged else matched


def _merge_spans(matched: list[Span], tagged: list[Span]) -> list[Span]:
    starts = [span.start for span in matched]
    max_ends = [0, *accumulate((span.end for span in matched), max)]
    uncovered = [
        span for span in tagged if max_ends[bisect_right(starts, span.start)] < span.end
    ]
    return sorted(matched + uncovered, key=lambda span: span.start)


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _encode_word_features(
    words: WordBatch, feature_ids: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a multi-hot matrix of the distinct sets of known features, and each word's row index.

    Random-looking text has nearly as many shapes as words, but few distinct sets of known features.
    """
    feature_sets = [
        tuple(feature_ids[name] for name in names if name in feature_ids)
        for names in words.features
    ]
    row_by_features = {
        features: row for row, features in enumerate(dict.fromkeys(feature_sets))
    }
    matrix = np.zeros((len(row_by_features), len(feature_ids)))
    for features, row in row_by_features.items():
        matrix[row, list(features)] = 1
    return (
        matrix,
        np.array([row_by_features[features] for features in feature_sets])[words.types],
    )
