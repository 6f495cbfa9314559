"""Utilities for applying vectorised kernels to text columns in size-bounded slices of rows."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from holdfast.functions.sql_text import quoted
from holdfast.sources.workspace import ship_package

BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2 * BATCH_BYTES
CACHE_BYTES = 48 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Kana and Han are written without spaces, so each of their characters counts as a word.
_WORD_PATTERN = re.compile(r"[^\W\u3040-\u30ff\u3400-\u9fff]+|\w")

Kernel = Callable[[pa.Array], pa.Array]


def sanitize_text(column: str) -> Column:
    """Cast the column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(quoted(column)).cast("string")), F.lit("")
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to workers and limit the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def broadcast_kernel(
    spark: SparkSession, kernel: Kernel, slice_bytes: int = SLICE_BYTES
) -> Kernel:
    """Broadcast a kernel that maps each text to one value, and return a wrapper to call in tasks.

    The kernel holds a fixed-size model. Because it is broadcast, any lazily built state is reused
    across tasks. It receives about ``slice_bytes`` of text per call.
    """
    prepare_workers(spark)
    bc_kernel = spark.sparkContext.broadcast(kernel)
    return lambda texts: pa.concat_arrays(
        list(map(bc_kernel.value, _iter_slices(texts, slice_bytes)))
    )


def make_text_udf(
    spark: SparkSession,
    kernel: Kernel,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[str], Column]:
    """Return a function that applies ``sanitize_text`` and then the kernel to a named column."""
    apply_kernel = broadcast_kernel(spark, kernel, slice_bytes)

    @F.arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(apply_kernel, batches)
        # Workers are reused across tasks, and the memory pool would otherwise retain freed buffers.
        pa.default_memory_pool().release_unused()

    return lambda column: text_udf(sanitize_text(column))


def _iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    splits = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    for start, stop in pairwise([0, *splits, len(texts)]):
        yield texts[start:stop].cast(pa.string())


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data``. Offsets are in elements, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, word_starts: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on the ``word_starts`` byte mask, returning all words and each text's offsets."""
    data, offsets = raw_bytes(texts)
    is_boundary = np.append(word_starts(data), True)
    # At a text's last byte the mask may have looked ahead into the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    return to_binary_array(data, splits).view(pa.string()), np.searchsorted(
        splits, offsets
    )


def code_points(text: str) -> np.ndarray:
    """Convert the text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def word_hashes(text: str) -> np.ndarray:
    """Return a 64-bit hash of each lowercased alphanumeric word, in order."""
    words = " ".join(_WORD_PATTERN.findall(text.lower())).encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def derive_keys(seed: int, count: int) -> np.ndarray:
    """Derive pseudorandom 64-bit keys from the seed, reproducibly across NumPy versions."""
    return splitmix64_mix(
        splitmix64_mix(np.uint64([seed % 2**64])) + np.arange(count, dtype=np.uint64)
    )


class WordCache:
    """Applies a kernel once per distinct word and caches the results, up to a size limit."""

    def __init__(self, kernel: Kernel, max_bytes: int = CACHE_BYTES) -> None:
        self._kernel, self._max_bytes = kernel, max_bytes
        self._words = pa.array([], pa.string())
        self._values = kernel(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        hits = pc.index_in(self._words, value_set=distinct)
        cache_idx = np.full(len(distinct), -1)
        cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        is_new = cache_idx < 0
        new_words = distinct.filter(is_new)
        cache_idx[is_new] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, self._kernel(new_words)])

        values = self._values.take(cache_idx)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = distinct, values
        return values.take(encoded.indices)
