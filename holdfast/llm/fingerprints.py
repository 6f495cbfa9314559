"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

A document is a set of words weighted by term frequency. Each sample selects a word and a quantised
weight, using gamma variates that depend only on the word. Two documents produce the same sample
with a probability equal to their generalised Jaccard similarity: the sum of per-word minimum
weights divided by the sum of per-word maximum weights.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.defaults import SEED
from holdfast.llm.texts import (
    to_binary_array,
    derive_keys,
    splitmix64_mix,
    make_text_udf,
    word_hashes,
)

NUM_SAMPLES = 64
SAMPLE_BYTES = 4

_TERM_BATCH_SIZE = 512
_SAMPLE_BATCH_SIZE = 32
_NO_SAMPLE = np.iinfo(np.uint64).max


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    samples: int = NUM_SAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Add or replace a binary fingerprint column with ``samples`` samples of the full text.

    Words are lower-cased runs of letters and digits. Equal bags of words have equal fingerprints,
    so null, empty and wordless texts share one that is dissimilar to all others. Ties between words
    go to the smaller sample. Rows are processed independently, and other columns pass through.
    """
    kernel = partial(_compute_fingerprints, samples=samples, seed=seed)
    return docs.withColumn(
        output_col, make_text_udf(docs.sparkSession, kernel, "binary")(text_col)
    )


def estimate_jaccard_similarity(
    left: Column, right: Column, samples: int = NUM_SAMPLES
) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples.

    The standard error is at most ``0.5 / sqrt(samples)``. Returns null if either input is null.
    """
    starts = F.sequence(F.lit(1), F.lit(samples * SAMPLE_BYTES), F.lit(SAMPLE_BYTES))

    def add_match(acc: Column, start: Column) -> Column:
        size = F.lit(SAMPLE_BYTES)
        return acc + (left.substr(start, size) == right.substr(start, size)).cast("int")

    return F.aggregate(starts, F.lit(0), add_match) / samples


def weighted_draws(
    terms: np.ndarray, weights: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return a draw per weighted term and sample: priority in the high 32 bits, id in the low 32.

    A document's sample is the draw with the minimum priority among its terms. ``keys`` has two rows
    of random numbers and one column per sample.
    """
    hash_a, hash_b = (splitmix64_mix(terms[:, None] ^ key) for key in keys)
    step = -np.log(_bits_to_uniform(hash_a, 0) * _bits_to_uniform(hash_a, 21))
    scale = -np.log(_bits_to_uniform(hash_a, 42) * _bits_to_uniform(hash_b, 0))
    shift = _bits_to_uniform(hash_b, 21)
    level = np.floor(np.log(weights, dtype=np.float32)[:, None] / step + shift)
    priority = scale * np.exp(step * (shift - level - 1))
    sample_ids = terms.astype(np.uint32)[:, None] + level.astype(np.int32).view(
        np.uint32
    )
    # Positive floats sort in the same order as their bit patterns.
    return priority.view(np.uint32).astype(np.uint64) << 32 | sample_ids


def _bits_to_uniform(bits: np.ndarray, offset: int) -> np.ndarray:
    """Convert the 21 bits starting at ``offset`` to a float in the open interval (0, 1)."""
    return (
        ((bits >> offset).astype(np.int32) & 2**21 - 1).astype(np.float32) + 0.5
    ) * 2.0**-21


def _compute_fingerprints(texts: pa.Array, samples: int, seed: int) -> pa.Array:
    bags = [
        np.unique(word_hashes(text), return_counts=True) for text in texts.to_pylist()
    ]
    terms, counts = map(np.concatenate, zip((np.uint64([]), np.int64([])), *bags))
    ends = np.cumsum([len(bag) for bag, _ in bags], dtype=int)

    # Many documents share (term, count) pairs, so compute draws once per distinct pair.
    encoded = pa.array(
        splitmix64_mix(terms) + counts.view(np.uint64)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), int)
    unique_indices[codes] = np.arange(len(codes))

    keys = derive_keys(seed, 2 * samples)
    min_draws = np.empty((len(texts), samples), np.uint64)
    for sample_start in range(0, samples, _SAMPLE_BATCH_SIZE):
        columns = slice(sample_start, sample_start + _SAMPLE_BATCH_SIZE)
        batch_keys = keys.reshape(-1, 2)[columns].T
        draws = np.empty((len(unique_indices), batch_keys.shape[1]), np.uint64)
        for start in range(0, len(unique_indices), _TERM_BATCH_SIZE):
            idx = unique_indices[start : start + _TERM_BATCH_SIZE]
            draws[start : start + len(idx)] = weighted_draws(
                terms[idx], counts[idx], batch_keys
            )
        for row, doc_codes in zip(min_draws[:, columns], np.split(codes, ends)):
            draws.take(doc_codes, axis=0).min(axis=0, initial=_NO_SAMPLE, out=row)
    return to_binary_array(
        min_draws.astype("<u4").ravel(), np.arange(len(texts) + 1) * samples
    )
