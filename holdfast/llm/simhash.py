"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, 2012).

Fingerprints within a small Hamming distance must nearly match in at least one segment. Each
distinct fingerprint is indexed by its segments and probes a small Hamming ball around each one.
Candidates are then verified on the full distance. Exact duplicates share a fingerprint and are
searched only once.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from holdfast.functions.sql_text import sql_array
from holdfast.llm.components import connected_components
from holdfast.llm.texts import make_text_udf
from holdfast.operators.skew import broadcast_if_small, lookup_join
from holdfast.sources.workspace import materialize, measure_size

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
NUM_SEGMENTS = 2
HASH_SEED = 42

# Buckets with more distinct fingerprints than this are reindexed with longer keys.
BUCKET_FINGERPRINTS = 128

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15


def with_simhash(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add or replace ``fingerprint`` with the bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts, and tied bits are 0. Text shorter than ``shingle_words`` forms a single shingle; null or
    blank text hashes to zero. The 64 bits are returned as a signed long.
    """
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return docs.withColumn(
        "fingerprint", make_text_udf(docs.sparkSession, kernel, "long")(text)
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the connected component's min id).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so empty
    and null texts form one group. Returns one row per input row, including duplicates, and ignores
    other columns. Rows with a null id are grouped too, but ``component_id`` is null only if every
    id in the group is null.
    """
    return _assign_groups(docs, shingle_words, max_distance).drop("leads")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the lowest ``doc_id``, with all its columns.

    Null ids sort last, and ties are broken by lowest fingerprint, then text. Dissimilar texts are
    all kept even if they share an id. The text is not shuffled when few rows are dropped.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    flagged_ids = materialize(
        groups.groupBy("doc_id")
        .agg(F.bool_or("leads").alias("stays"), F.count("*").alias("rows"))
        .filter("NOT stays OR rows > 1 OR doc_id IS NULL")
        .drop("rows")
    )
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    with_id = rows.filter("doc_id IS NOT NULL")
    without_id = rows.filter("doc_id IS NULL")
    deduped = with_id.join(
        broadcast_if_small(flagged_ids), "doc_id", "left_anti"
    ).select("row.*")
    if flagged_ids.filter("stays").isEmpty():
        return deduped

    # Use the fingerprint to disambiguate rows with a duplicate or null id.
    ambiguous = with_id.join(
        broadcast_if_small(flagged_ids).filter("stays"), "doc_id", "left_semi"
    )
    key = F.struct("doc_id", "fingerprint").alias("key")
    resolved = (
        with_simhash(ambiguous.union(without_id), shingle_words)
        .groupBy(key)
        .agg(F.min_by("row", F.struct("text")).alias("row"))
        .join(groups.filter("leads").select(key).distinct(), "key", "left_semi")
    )
    return deduped.union(resolved.select("row.*"))


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Like ``group_near_duplicates``, with ``leads`` flagging the canonical id and fingerprint."""
    hashed = materialize(
        with_simhash(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    aggs = F.min("doc_id").alias("first"), F.count("*").alias("rows")
    nodes = materialize(hashed.groupBy("fingerprint").agg(*aggs))
    roots = connected_components(
        find_near_pairs(nodes.select("fingerprint"), max_distance)
    )
    grouped = materialize(
        nodes.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("rows > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    canonical = F.expr("min(struct(first IS NULL, first, fingerprint))").alias("leader")
    components = lookup_join(
        grouped, grouped.groupBy("root").agg(canonical), ["root"]
    ).selectExpr(
        "fingerprint",
        "leader.first AS component_id",
        "fingerprint = leader.fingerprint AS leads",
    )
    return lookup_join(hashed, components, ["fingerprint"], "left").selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
        "leads IS NULL OR (leads AND doc_id <=> component_id) AS leads",
    )


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Find all pairs ``low`` < ``high`` of distinct ``fingerprint`` values within ``max_distance``.

    Oversized buckets are split rather than scanned. Their remaining bits are divided into
    ``max_distance + 1`` parts and their entries are reindexed under each. A near pair must match
    on at least one part, so no pair is missed, and no probe scans more than
    ``BUCKET_FINGERPRINTS`` entries.
    """
    masks = [
        _build_bitmask(bits)
        for bits in np.array_split(range(_FINGERPRINT_BITS), segments)
    ]
    ball_sql = sql_array(
        f"struct({_to_long_literal(mask)}, {_to_long_literal(_build_bitmask(flips))}, {_to_long_literal(_build_bitmask(flips[-1:]))})"
        for mask, flips in _hamming_balls(masks, max_distance)
    )
    index = fingerprints.selectExpr(
        "fingerprint AS filed",
        f"explode({sql_array(map(_to_long_literal, masks))}) AS mask",
    )
    # When two fingerprints differ in a segment, only the one with the top differing bit set probes.
    probes = (
        fingerprints.selectExpr(
            "fingerprint", f"inline({ball_sql}) AS (mask, flips, last_flip)"
        )
        .filter("fingerprint & last_flip = last_flip")
        .selectExpr("fingerprint", "fingerprint ^ flips AS sought", "mask")
    )

    join_keys, pair_dfs = ["mask", "key"], []
    while True:
        index = index.withColumn("key", F.expr("filed & mask"))
        probes = probes.withColumn("key", F.expr("sought & mask"))
        is_oversized = F.col("count") > max(BUCKET_FINGERPRINTS, 2.0**max_distance)
        oversized = materialize(
            index.groupBy(*join_keys).count().filter(is_oversized).drop("count")
        )
        if not measure_size(oversized).rows:
            pair_dfs.append(_verify_candidates(probes, index, max_distance))
            return reduce(DataFrame.union, pair_dfs).distinct()
        small_buckets = lookup_join(index, oversized, join_keys, "left_anti")
        pair_dfs.append(_verify_candidates(probes, small_buckets, max_distance))
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        extended_mask = F.explode(_extend_masks(masks, max_distance + 1))
        index, probes = (
            materialize(lookup_join(df, oversized, join_keys, "left_semi")).withColumn(
                "mask", extended_mask
            )
            for df in (index, probes)
        )


def _verify_candidates(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    return (
        probes.join(index, ["mask", "key"])
        .filter(f"bit_count(fingerprint ^ filed) <= {max_distance}")
        .filter("sought != fingerprint OR fingerprint < filed")
        .selectExpr(
            "least(fingerprint, filed) AS low", "greatest(fingerprint, filed) AS high"
        )
    )


def _hamming_balls(
    masks: Sequence[int], distance: int
) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Yield (segment mask, bits to flip) probes that cover every pair within ``distance``."""
    for segment_idx, mask in enumerate(masks):
        bits = [bit for bit in range(_FINGERPRINT_BITS) if mask >> bit & 1]
        for radius in range((distance - segment_idx) // len(masks) + 1):
            yield from zip(repeat(mask), combinations(bits, radius))


def _extend_masks(masks: Sequence[int], num_parts: int) -> Column:
    """Return an array of the row's ``mask`` extended with each part of its unset bits."""
    entries = []
    for mask in masks:
        unset_bits = [bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1]
        extended = [
            _to_long_literal(mask | _build_bitmask(unset_bits[i::num_parts]))
            for i in range(num_parts)
        ]
        entries += [_to_long_literal(mask), sql_array(extended)]
    return F.expr(f"map({', '.join(entries)})[mask]")


def _build_bitmask(bits: Sequence[int]) -> int:
    return sum(1 << int(bit) for bit in bits)


def _to_long_literal(pattern: int) -> str:
    """Format a 64-bit pattern as a signed SQL long literal."""
    return f"({(pattern + 2**63) % 2**64 - 2**63}L)"


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    margins = np.zeros((len(texts), _FINGERPRINT_BITS), np.int64)
    for margin, text in zip(margins, texts.view(pa.binary()).to_pylist()):
        words = text.lower().split()
        shifted = [
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ]
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
        while (
            batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        ).size:
            bit_counts = (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, _FINGERPRINT_BITS)
                .sum(0, dtype=np.uint16)
            )
            margin += 2 * bit_counts.astype(np.int64) - len(batch)
    return pa.array(np.packbits(margins > 0).view(np.int64))
