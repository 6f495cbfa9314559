"""Encode texts as padded sequences of word types, where a type is a (word shape, cue class) pair.

``Smith,`` has the shape ``Xxxxx,`` and ``555-0199`` has ``ddd-dddd``. A corpus has few distinct
types, so features are computed once per type instead of once per word.
"""

import re
import sys
from collections.abc import Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.crf import PADDING, CONTEXT_RADIUS
from holdfast.llm.texts import to_binary_array, code_points

# Words that signal or form part of PII, grouped by class, in lowercase Latin-1.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme mlle señor señora sr sra",
    "name": "name nom nombre surname signed patient",
    "street": "street road avenue lane drive boulevard square straße strasse rue calle avenida",
    "phone": "phone tel telephone telefon téléphone teléfono mobile cell fax call",
    "identity": "ssn passport dni",
    "secret": "password passwd pwd passwort contraseña token secret api_key apikey bearer",
    "key": "akia aiza ghp_ xoxb",
    "link": "is ist est es number no me",
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu",
}

_SEPARATORS = "=:|<>"
_OPENERS, _CLOSERS = b"\"'([{", b"\"')]}.,;!?"
_MAX_EDGE_PUNCTUATION = 3

# Words long enough to be access keys are looked up by prefix.
_KEY_LENGTH, _KEY_PREFIX = 20, 4

_CUE_CLASSES = ["", *CUE_WORDS]
_CUE_CLASS_BY_WORD = {
    word.encode("latin-1"): _CUE_CLASSES.index(cue_class)
    for cue_class, words in CUE_WORDS.items()
    for word in words.split()
}


class WordBatch(NamedTuple):
    """Words from a batch of texts, padded by ``CONTEXT_RADIUS`` before, between and after texts.

    ``types`` holds indices into ``features``. ``start`` and ``end`` are code point offsets within
    text ``text_no``, excluding leading and trailing quotes, brackets and punctuation.
    """

    features: list[tuple[str, ...]]
    types: np.ndarray
    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray


def extract_words(texts: Sequence[str]) -> WordBatch:
    """Split texts into words on whitespace and ``= : | < >``."""
    codes = code_points(f" {' '.join(texts)} ")
    char_shapes, lowercased = (table[codes] for table in _build_character_tables())
    edges = np.flatnonzero(np.diff(char_shapes != ord(" "))) + 1
    start, end = _strip_edge_punctuation(char_shapes, edges[::2], edges[1::2])

    shape = _alternating_slices(char_shapes, edges).dictionary_encode()
    cue_end = np.where(end - start < _KEY_LENGTH, end, start + _KEY_PREFIX)
    lookup_keys = _alternating_slices(
        lowercased, np.stack([start, cue_end], axis=1).ravel()
    )
    cue = (
        pc.index_in(lookup_keys, value_set=pa.array(list(_CUE_CLASS_BY_WORD)))
        .fill_null(-1)
        .to_numpy()
    )
    pairs = (
        shape.indices.to_numpy() * len(_CUE_CLASSES)
        + np.array([*_CUE_CLASS_BY_WORD.values(), 0])[cue]
    )
    encoded_pairs = pa.array(pairs).dictionary_encode()
    unique_shapes = shape.dictionary.to_pylist()
    features = [
        _extract_features(
            unique_shapes[pair // len(_CUE_CLASSES)],
            _CUE_CLASSES[pair % len(_CUE_CLASSES)],
        )
        for pair in encoded_pairs.dictionary.to_pylist()
    ]

    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    word_offsets = np.searchsorted(start, text_offsets)
    text_no = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    types = encoded_pairs.indices.to_numpy() + 1
    columns = types, text_no, start - text_offsets[text_no], end - text_offsets[text_no]
    padded = (
        np.insert(column, np.repeat(word_offsets, CONTEXT_RADIUS), PADDING)
        for column in columns
    )
    return WordBatch([("padding",), *features], *padded)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to shape character and to lowercase Latin-1 (or 0)."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codes.view("U1")
    is_separator = np.strings.isspace(characters) | np.isin(
        codes, code_points(_SEPARATORS)
    )
    predicates = (np.strings.isupper, np.strings.isalpha, np.strings.isdecimal)
    class_masks = [
        is_separator,
        *(predicate(characters) for predicate in predicates),
        codes > 127,
    ]
    char_shapes = np.select(class_masks, code_points(" Xxd*"), codes).astype(np.uint8)
    lowercased = np.zeros(len(codes), np.uint8)
    lowercased[:256] = code_points(bytes(range(256)).decode("latin-1").lower())
    return char_shapes, lowercased


def _alternating_slices(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Return the slices ``edges[0]:edges[1]``, ``edges[2]:edges[3]``, etc. as a binary array."""
    return to_binary_array(values, np.append(edges, len(values))).take(
        np.arange(0, len(edges), 2)
    )


def _strip_edge_punctuation(
    char_shapes: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_opener, is_closer = (
        np.isin(np.arange(256), list(chars)) for chars in (_OPENERS, _CLOSERS)
    )
    for _ in range(_MAX_EDGE_PUNCTUATION):
        end = end - (is_closer[char_shapes[end - 1]] & (end - start > 1))
        start = start + (is_opener[char_shapes[start]] & (end - start > 1))
    return start, end


@lru_cache(maxsize=2**14)
def _extract_features(shape: bytes, cue: str) -> tuple[str, ...]:
    stripped = (shape.rstrip(_CLOSERS).lstrip(_OPENERS) or shape).decode()
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    classes = "".join(sorted(set(re.sub("[^Xxd]", "*", short_shape))))
    length_bucket = len(stripped).bit_length()
    features = [
        "word",
        f"runs={short_shape[:8]}",
        f"classes={classes},size={length_bucket}",
        f"classes={classes},changes={min(len(short_shape).bit_length(), 4)}",
        f"digits={re.sub('[Xx]+', 'x', stripped[:20]) if 'd' in classes else ''}",
        f"opener={chr(shape[0]) if shape[0] in _OPENERS else ''}",
        f"closer={chr(shape[-1]) if shape[-1] in _CLOSERS else ''}",
        f"cue={cue}",
    ]
    return tuple(feature for feature in features if not feature.endswith("="))
