"""Top-k nearest neighbour search by inner product, as a block matrix join on int8 codes.

Each pair of a query block and a candidate block forms a tile. Within a tile, the product of the
int8 codes estimates all scores, with an error bound for each. Only pairs whose upper bound reaches
the query's k-th best lower bound are rescored from the original vectors, and the per-tile results
are merged with heaps. The bounds always hold, so no true neighbour is missed.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql_text import quoted
from holdfast.llm.texts import prepare_workers
from holdfast.sources.workspace import materialize, measure_size

QUERY_BLOCK_SIZE = 16_384
CANDIDATE_BLOCK_SIZE = 8_192

_MAX_TASKS = 100_000
_QUERY_BATCH_SIZE = 64
_MAX_QUANTIZED_VALUE = 127
# Widens the error bounds by far more than any double-precision rounding error in a score.
_ROUNDING_TOLERANCE = 1e-9

_TOP_K_SCHEMA = "query_id long, vec_id array<long>, score array<double>"
_TOP_K_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_block: int = QUERY_BLOCK_SIZE,
    candidate_block: int = CANDIDATE_BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the inner product of the original vectors, summed from left to right in double
    precision. Ties go to the smaller id. A query never matches its own id and is compared only with
    vectors of the same dimension. Rows are dropped if the id is null, or if the vector is null,
    empty, all zeros or contains a null or non-finite value. Rows are deduplicated by id, keeping
    the minimum vector. Other columns are ignored, and a query without candidates produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(queries.sparkSession)
    queries = _prepare_vectors(queries, id_col, vector_col)
    candidates = _prepare_vectors(candidates, id_col, vector_col)
    grid_rows = max(math.ceil(measure_size(queries).rows / query_block), 1)
    grid_cols = max(math.ceil(measure_size(candidates).rows / candidate_block), 1)
    num_tasks = min(grid_rows * grid_cols, _MAX_TASKS)

    def group_by_tile(df: DataFrame, row_expr: str, col_expr: str) -> DataFrame:
        tiled = df.selectExpr(
            "*", "size(vector) AS width", f"{row_expr} AS r", f"{col_expr} AS c"
        )
        task_expr = f"int((bigint(r) * {grid_cols} + c) % {num_tasks}) AS task"
        partitioned = tiled.selectExpr("*", task_expr).repartitionById(
            num_tasks, "task"
        )
        return partitioned.groupBy("task", "r", "c", "width")

    hash_block = "int(pmod(xxhash64(id), {}))".format
    all_blocks = "explode(sequence(0, {} - 1))".format
    top_k = (
        group_by_tile(queries, hash_block(grid_rows), all_blocks(grid_cols))
        .cogroup(
            group_by_tile(candidates, all_blocks(grid_rows), hash_block(grid_cols))
        )
        .applyInArrow(lambda left, right: _search_tile(left, right, k), _TOP_K_SCHEMA)
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(lambda batches: _merge_top_k(batches, k), _TOP_K_SCHEMA)
    )
    ranked = top_k.select("query_id", F.posexplode(F.arrays_zip("vec_id", "score")))
    return ranked.selectExpr("query_id", "pos + 1 AS rank", "col.*")


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    projected = df.selectExpr(
        f"bigint({quoted(id_col)}) AS id", f"{quoted(vector_col)} AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = projected.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return materialize(valid.groupBy("id").agg(F.min("vector").alias("vector")))


class Block(NamedTuple):
    """Quantised vectors: each is ``scale * (codes + error)``, with ``error_norm = |error|``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    code_norm: np.ndarray
    error_norm: np.ndarray

    @classmethod
    def quantise(cls, table: pa.Table) -> "Block":
        """Build a quantised block from the ``id`` and ``vector`` columns, sorted by id."""
        table = table.sort_by("id")
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = flat.astype(float).reshape(len(table), -1)
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * _MAX_QUANTIZED_VALUE
        codes = np.rint(scaled)
        code_norm = np.linalg.norm(codes, axis=1)
        error_norm = (
            np.linalg.norm(scaled - codes, axis=1) + _ROUNDING_TOLERANCE * code_norm
        )
        ids = table["id"].to_numpy()
        scale = max_abs / _MAX_QUANTIZED_VALUE
        return cls(ids, vectors, codes.astype(np.int8), scale, code_norm, error_norm)

    def take(self, indices: slice | np.ndarray) -> "Block":
        """Return a block containing the vectors at ``indices``."""
        return Block(*(field[indices] for field in self))

    def first_copies(self, count: int) -> "Block":
        """Keep the first ``count`` copies of each vector, as later duplicates always lose ties."""
        as_bytes = self.vectors.view(f"V{self.vectors[0].nbytes}").ravel()
        order = np.argsort(as_bytes, kind="stable")
        is_extra_copy = as_bytes[order[count:]] == as_bytes[order[:-count]]
        return self.take(np.setdiff1d(order, order[count:][is_extra_copy]))


def score_bounds(queries: Block, candidates: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on every inner product, in units of each query's scale."""
    # BLAS has no integer matmul, but floats represent these sums of int8 products exactly.
    dtype = (
        np.float32
        if queries.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
        else np.float64
    )
    estimate = (
        queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    ) * candidates.scale
    # By Cauchy-Schwarz, (q + e).(c + f) is within |e||c| + (|q| + |e|)|f| of q.c.
    query_norms = np.stack(
        [queries.error_norm, queries.code_norm + queries.error_norm], axis=1
    )
    error = query_norms @ (
        np.stack([candidates.code_norm, candidates.error_norm]) * candidates.scale
    )
    return estimate - error, estimate + error


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    if not len(query_table) or not len(candidate_table):
        return _TOP_K_ARROW_SCHEMA.empty_table()
    queries = Block.quantise(query_table)
    candidates = Block.quantise(candidate_table).first_copies(k + 1)
    return pa.Table.from_batches(
        _top_k_candidates(
            queries.take(slice(start, start + _QUERY_BATCH_SIZE)), candidates, k
        )
        for start in range(0, len(query_table), _QUERY_BATCH_SIZE)
    ).combine_chunks()


def _top_k_candidates(queries: Block, candidates: Block, k: int) -> pa.RecordBatch:
    lower, upper = score_bounds(queries, candidates)
    # One of the top matches may be the query itself, so pruning must keep the top k + 1.
    cutoff_rank = min(k + 1, len(candidates.ids))
    query_idx, candidate_idx = np.nonzero(
        upper >= np.partition(lower, -cutoff_rank)[:, [-cutoff_rank]]
    )
    is_not_self = queries.ids[query_idx] != candidates.ids[candidate_idx]
    query_idx = query_idx[is_not_self]
    candidate_idx = candidate_idx[is_not_self]

    scores = np.zeros(len(query_idx))
    for query_values, candidate_values in zip(queries.vectors.T, candidates.vectors.T):
        scores += query_values[query_idx] * candidate_values[candidate_idx]

    order = np.lexsort([candidate_idx, -scores, query_idx])
    order = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    offsets = np.searchsorted(query_idx[order], np.arange(len(queries.ids) + 1)).astype(
        np.int32
    )
    flat_columns = [candidates.ids[candidate_idx[order]], scores[order]]
    list_columns = [
        pa.ListArray.from_arrays(offsets, values) for values in flat_columns
    ]
    return pa.record_batch([queries.ids, *list_columns], _TOP_K_ARROW_SCHEMA)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge per-tile results with a heap of size ``k``. Each query's rows must be contiguous."""

    def iter_merged_rows() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for query_id, tiles in groupby(rows, itemgetter("query_id")):
            pairs = (
                pair for tile in tiles for pair in zip(tile["vec_id"], tile["score"])
            )
            if top_k := heapq.nsmallest(k, pairs, key=lambda pair: (-pair[1], pair[0])):
                ids, scores = zip(*top_k)
                yield {"query_id": query_id, "vec_id": ids, "score": scores}

    for chunk in batched(iter_merged_rows(), 1024):
        yield pa.RecordBatch.from_pylist(list(chunk), _TOP_K_ARROW_SCHEMA)
