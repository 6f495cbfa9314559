import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from holdfast.llm import jobs, simhash
from holdfast.llm.components import connected_components
from holdfast.operators import skew
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in starts
    ]
    digests = [shingle_hash.intdigest() for shingle_hash in hashes]
    return sum(
        (2 * sum(h >> bit & 1 for h in digests) > len(digests)) << bit
        for bit in range(64)
    )


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def test_near_duplicates_job_matches_brute_force(spark, small_data, small_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in small_texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_component_roots(fingerprints, edges)
    assert edges
    assert_rows(
        jobs.find_near_duplicates(spark, small_data),
        [
            (doc_id, f"{fingerprint:016x}", roots[doc_id])
            for doc_id, fingerprint in fingerprints.items()
        ],
    )


def test_edge_case_documents_have_expected_fingerprints_and_groups(spark):
    docs_df, rows = make_edge_case_documents(spark)
    groups = simhash.group_near_duplicates(docs_df).collect()
    assert_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in groups
        ],
        [
            (doc_id, reference_fingerprint(text), 0 if doc_id in (1, 2) else doc_id)
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(
    ("distance", "segments", "bucket"),
    [(0, 2, 128), (2, 2, 128), (2, 2, 12), (5, 3, 10**6)],
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(
    spark, monkeypatch, distance, segments, bucket
):
    monkeypatch.setattr(simhash, "BUCKET_FINGERPRINTS", bucket)
    rng = random.Random(1)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for centre in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(150)
    }
    signed_fingerprints = sorted(np.uint64(list(fingerprints)).view(np.int64).tolist())
    expected_pairs = [
        (a, b)
        for a, b in combinations(signed_fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = make_df(spark, "fingerprint long", list(zip(signed_fingerprints)))
    assert_rows(
        simhash.find_near_pairs(fingerprints_df, distance, segments), expected_pairs
    )


def test_connected_components_handles_chain_and_star_graphs_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    chain = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 100),
    ]
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    assert_rows(
        connected_components(make_df(spark, "a long, b long", edges)), roots.items()
    )


def test_deduplication_keeps_one_document_per_group_and_preserves_schema(spark):
    long_text = generate_text(3_000, seed=3)
    short_text = generate_text(50, seed=4)
    texts = [
        long_text + "ba",
        long_text,
        short_text,
        short_text,
        None,
        "",
        "lone",
        "nameless",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [9, 5, 2, 2, 4, 3, 1, None])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (5, long_text),
        (2, short_text),
        (3, ""),
        (1, "lone"),
        (None, "nameless"),
    ]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    text = generate_text(3_000, seed=3)
    variants = (text + generate_text(4, seed) for seed in range(20))
    hamming_distances = {
        variant: (
            reference_fingerprint(variant) ^ reference_fingerprint(text)
        ).bit_count()
        for variant in variants
    }
    near_duplicate = next(
        variant for variant, distance in hamming_distances.items() if distance in (1, 2)
    )
    rows = [
        (1, "one"),
        (1, "other"),
        (2, "ONE"),
        (2, "own"),
        (3, text),
        (3, near_duplicate),
        (None, "own"),
    ]
    rows += [(None, "no id"), (None, "No id"), (None, "no id either")]
    expected_text = min(
        text,
        near_duplicate,
        key=lambda candidate: np.uint64(reference_fingerprint(candidate)).view(
            np.int64
        ),
    )
    assert_rows(
        simhash.drop_near_duplicates(make_df(spark, "doc_id long, text string", rows)),
        [
            (1, "one"),
            (1, "other"),
            (2, "own"),
            (3, expected_text),
            (None, "No id"),
            (None, "no id either"),
        ],
    )


def test_empty_input_produces_no_groups(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
