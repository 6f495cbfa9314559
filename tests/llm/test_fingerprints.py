from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm.fingerprints import (
    estimate_jaccard_similarity,
    weighted_draws,
    with_fingerprint,
)
from holdfast.llm.texts import derive_keys
from tests.builders import make_df
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


def generalised_jaccard(left, right):
    left, right = (
        Counter(text.replace(",", "").replace(".", "").split())
        for text in (left, right)
    )
    return (left & right).total() / (left | right).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    text = generate_text(300, seed=1)
    pairs = [
        ("a " * 10, "a " * 3),
        ("a " * 1000 + "b", "a " * 900 + "b " * 50),
        ("a b c", "d e f"),
        (text, text + generate_text(100, seed=2)),
        (text, generate_text(300, seed=3)),
    ]
    pairs_df = make_df(spark, "one string, other string", pairs)
    for text_col in ("one", "other"):
        pairs_df = with_fingerprint(pairs_df, text_col, f"of_{text_col}", samples=4096)
    similarity_col = estimate_jaccard_similarity(
        F.col("of_one"), F.col("of_other"), samples=4096
    )
    for left, right, similarity in pairs_df.select(
        "one", "other", similarity_col
    ).collect():
        assert similarity == pytest.approx(generalised_jaccard(left, right), abs=0.025)


def test_collision_rate_approximates_similarity_for_fractional_weights():
    terms = derive_keys(1, 3)
    keys = derive_keys(2, 40_000).reshape(2, -1)
    weights = np.array([[0.2, 1.5, 0.01], [0.6, 0.5, 0.7]])
    left, right = (
        weighted_draws(terms, doc_weights, keys).min(axis=0).astype(np.uint32)
        for doc_weights in weights
    )
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(left == right) == pytest.approx(expected, abs=0.01)


def test_fingerprint_depends_only_on_document_words(spark):
    docs_df, rows = make_edge_case_documents(spark)
    single_partition_rows = (
        with_fingerprint(docs_df.coalesce(1))
        .select("doc_id", "fingerprint", "score")
        .collect()
    )
    fingerprints_by_id = dict(
        with_fingerprint(docs_df.repartition(9))
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert len(single_partition_rows) == len(rows)
    assert all(
        row[1:] == (fingerprints_by_id[row.doc_id], "mine")
        for row in single_partition_rows
    )
    assert (
        fingerprints_by_id[0] == fingerprints_by_id[1] == fingerprints_by_id[2]
        and len(set(fingerprints_by_id.values())) == len(fingerprints_by_id) - 2
    )
    reordered = with_fingerprint(documents(spark, ["Words, two!"])).first()
    assert reordered.fingerprint == fingerprints_by_id[4]


def test_handles_empty_input_and_null_fingerprints(spark):
    assert with_fingerprint(documents(spark, [])).collect() == []
    similarity_col = estimate_jaccard_similarity(
        F.col("fingerprint"), F.lit(None).cast("binary")
    )
    assert (
        with_fingerprint(documents(spark, ["a"])).select(similarity_col).first()[0]
        is None
    )
