import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from holdfast.llm import jobs, jobs_sql
from holdfast.llm.neighbours import Block, find_nearest_neighbours, score_bounds
from tests.builders import NAN, make_df
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def test_neighbours_job_matches_reference_sql(spark, medium_data):
    neighbours_df = jobs.find_embedding_neighbours(spark, medium_data)
    assert_matches_sql(neighbours_df, jobs_sql.TOP_INNER_PRODUCTS_SQL, medium_data)


def test_blocked_search_matches_brute_force_with_duplicates_and_varying_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 12)) * 10.0 ** rng.uniform(-2, 1, (600, 1))
    vectors[::3] = 5 * vectors[1]
    vectors_df = make_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    queries_df = vectors_df.filter(F.col("vec_id") < 40)
    neighbours_df = find_nearest_neighbours(
        queries_df, vectors_df, k=7, query_block=15, candidate_block=100
    )

    expected = []
    for query_id in range(40):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1].tolist()
        top_ids = sorted(
            set(range(600)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert sorted(map(tuple, neighbours_df.collect())) == expected


def test_score_bounds_contain_exact_scores_and_prune_most_pairs():
    vectors = np.random.default_rng(1).normal(size=(2_000, 64))
    block = Block.quantise(pa.table({"id": range(2_000), "vector": list(vectors)}))
    lower, upper = score_bounds(block, block)
    exact_scores = vectors @ vectors.T / block.scale[:, None]
    assert (
        block.codes.dtype == np.int8
        and (lower < exact_scores).all()
        and (exact_scores < upper).all()
    )
    assert (upper >= np.sort(lower)[:, [-21]]).mean() < 0.03


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [math.inf, 1.0],
        [-math.inf, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0, 2.0]),
        (3, [9.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    )
    assert_rows(
        find_nearest_neighbours(vectors_df, vectors_df),
        [(1, 1, 2, -1.0), (2, 1, 1, -1.0)],
    )


def test_empty_queries_or_candidates_produce_no_rows(spark):
    single_row_df = make_df(spark, SCHEMA, [(1, [1.0])])
    empty_df = make_df(spark, SCHEMA, [])
    assert (
        find_nearest_neighbours(single_row_df, empty_df).count()
        == find_nearest_neighbours(empty_df, single_row_df).count()
        == 0
    )
