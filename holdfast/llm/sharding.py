"""Shard documents in Hilbert curve order over several metadata columns.

Each column is quantised into cells with roughly equal row counts, and the curve visits adjacent
cells consecutively. A run (a contiguous range of the curve) therefore covers a narrow range of
every column, so readers filtering on any of them can skip most files using Parquet statistics.

Boundaries are computed on a narrow projection of the keys. The text is shuffled once, in runs of
bounded size, so neither a large shard nor a skewed value ends up in a single task.
"""

import json
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from holdfast.llm.texts import prepare_workers
from holdfast.operators.ordering import with_bucket_index, with_running_totals
from holdfast.operators.skew import lookup_join
from holdfast.session import run_concurrently
from holdfast.sources.tables import get_max_partition_bytes, write_table
from holdfast.sources.workspace import materialize, measure_size

# Estimated size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 16

# Each run is one task and one file. Runs exceed their target size only to stay within this limit.
MAX_RUNS = 200_000

CELL_BITS = 8

_ADDED_COLUMNS = ("curve_index", "shard", "slot")


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus ``ROW_OVERHEAD_BYTES``."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str | Column],
    shards: int,
    balance: Literal["rows", "bytes"] = "rows",
    run_bytes: int | None = None,
) -> DataFrame:
    """Write the ``assign_shards`` output as Parquet partitioned by shard, and read it back."""
    sharded = assign_shards(docs, dimensions, shards, balance, run_bytes)
    return write_table(sharded, path, partition_by=["shard"])


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    shards: int,
    balance: Literal["rows", "bytes"] = "rows",
    run_bytes: int | None = None,
) -> DataFrame:
    """Add or replace ``curve_index``, ``shard`` and ``slot`` (the gapless index within the shard).

    Depending on ``balance``, shard row counts differ by at most one, or shard sizes are within one
    document of an even split. Nulls sort first in each dimension. Within a cell, rows are ordered
    by text hash, which keeps duplicates adjacent, and then by ``doc_id``. Duplicate rows each get
    a slot and may span a shard boundary. Some shards are empty if there are fewer rows than shards.
    All other columns are preserved.

    ``run_bytes`` defaults to the session's ``spark.sql.files.maxPartitionBytes``.
    """
    if (
        shards < 1
        or balance not in ("rows", "bytes")
        or not 0 < len(dimensions) * CELL_BITS < 64
    ):
        raise ValueError(
            "Expected at least one shard, rows or bytes, and one to seven dimensions"
        )
    prepare_workers(docs.sparkSession)
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    values = [F.named_struct(F.lit("value"), dimension) for dimension in dimensions]
    rows = docs.select(
        *[value.alias(axis) for axis, value in zip(axes, values)],
        F.xxhash64("text").alias("text_hash"),
        "doc_id",
        document_size().alias("size"),
        F.struct("*").alias("row"),
    )
    rows, keys = _disambiguate_duplicates(rows)
    edges = run_concurrently(
        docs.sparkSession, [partial(_compute_cell_edges, keys, axis) for axis in axes]
    )
    with_key = partial(_with_curve_key, edges=dict(zip(axes, edges)))
    runs = _compute_run_boundaries(
        with_key(keys),
        shards,
        balance,
        run_bytes or get_max_partition_bytes(docs.sparkSession),
    )

    starts_json = json.dumps([{"shard": run.shard, "slot": run.slot} for run in runs])
    start = F.from_json(F.lit(starts_json), "array<struct<shard: int, slot: long>>")[
        F.col("run")
    ]
    row_num = F.row_number().over(Window.partitionBy("shard", "run").orderBy("key"))
    data_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return (
        with_bucket_index(with_key(rows), "key", [run.key for run in runs[1:]], "run")
        .select(
            "row",
            "key",
            "run",
            start["shard"].alias("shard"),
            start["slot"].alias("slot"),
        )
        .repartitionById(max(len(runs), 1), "run")
        .select(
            *data_cols,
            "key.curve_index",
            "shard",
            (F.col("slot") + row_num - 1).alias("slot"),
        )
    )


def shard_bounds(sharded: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a pruning manifest of each shard's ``rows`` and per-column ``min_*`` and ``max_*``."""
    aggs = {"min": F.min, "max": F.max}
    bounds = [
        agg(name).alias(f"{label}_{name}")
        for name in columns
        for label, agg in aggs.items()
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``cells`` using Skilling's transform (2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= low_mask * is_set ^ swap_bits
            axis ^= swap_bits
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # Interleave the bits and decode the Gray code in a single pass.
            index = index << 1 | (axis >> level ^ index) & 1
    return index


def _disambiguate_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows and their materialized keys, with ``repeat_no`` as a tie-breaker.

    Rows with the same text and id cannot be told apart by key, so only those rows are materialized
    in full, together with their assigned numbers.
    """
    identity_hash = F.xxhash64("text_hash", "doc_id")
    rows = rows.withColumn("repeat_no", F.lit(0).cast("long"))
    keys = materialize(rows.drop("row"))
    counts = keys.groupBy(identity_hash.alias("identity")).count()
    duplicate_keys = materialize(counts.filter("count > 1").drop("count"))
    if not measure_size(duplicate_keys).rows:
        return rows, keys

    def join_duplicates(df: DataFrame, how: str) -> DataFrame:
        keyed = df.withColumn("identity", identity_hash)
        return lookup_join(keyed, duplicate_keys, ["identity"], how).drop("identity")

    numbered = join_duplicates(rows, "left_semi").withColumn(
        "repeat_no", F.monotonically_increasing_id()
    )
    duplicates = materialize(numbered)
    keys = materialize(
        join_duplicates(keys, "left_anti").unionByName(duplicates.drop("row"))
    )
    return join_duplicates(rows, "left_anti").unionByName(duplicates), keys


def _compute_cell_edges(keys: DataFrame, axis: str) -> list[str]:
    """Return the lower bound of every cell except the first. Values are binned by mid-rank."""
    counts = keys.groupBy(axis).count()
    ranked = with_running_totals(counts, [], [F.col(axis)], {"seen": F.col("count")})
    cell = F.expr(f"(2 * seen - count) * {2**CELL_BITS} div (2 * all_seen)").alias(
        "cell"
    )
    edges = []
    for cell_idx, min_value in sorted(
        ranked.groupBy(cell).agg(F.to_json(F.min(axis))).collect()
    ):
        edges += [min_value] * (cell_idx - len(edges))
    return edges


def _with_curve_key(rows: DataFrame, edges: Mapping[str, list[str]]) -> DataFrame:
    @F.arrow_udf("long")
    def curve_index(cells: pa.Array) -> pa.Array:
        matrix = cells.flatten().to_numpy().reshape(-1, len(edges))
        return pa.array(hilbert_index(matrix.T, CELL_BITS))

    for axis, axis_edges in edges.items():
        rows = with_bucket_index(rows, axis, axis_edges, f"{axis}_cell")
    index = curve_index(F.array(*[f"{axis}_cell" for axis in edges])).alias(
        "curve_index"
    )
    return rows.withColumn("key", F.struct(index, "text_hash", "doc_id", "repeat_no"))


def _compute_run_boundaries(
    keys: DataFrame, shards: int, balance: str, run_bytes: int
) -> list[Row]:
    """Return each run's ``shard``, first ``slot`` and first ``key`` (as JSON), in order."""
    weighted = keys.selectExpr("key", "1L AS own_rows", "size AS own_bytes")
    weights = {"rows": F.col("own_rows"), "bytes": F.col("own_bytes")}
    doubled_midpoint = f"decimal(2) * {balance} - own_{balance}"
    run_starts = (
        with_running_totals(weighted, [], [F.col("key")], weights)
        .groupBy(
            F.expr(f"({doubled_midpoint}) * {shards} div (2 * all_{balance})").alias(
                "shard"
            ),
            F.expr(
                f"(bytes - own_bytes) div greatest({run_bytes}, all_bytes div {MAX_RUNS})"
            ),
        )
        .agg(
            F.to_json(F.min("key")).alias("key"),
            F.expr("min(rows - own_rows)").alias("before"),
        )
    )
    slot = F.col("before") - F.min("before").over(Window.partitionBy("shard"))
    return sorted(run_starts.select("shard", slot.alias("slot"), "key").collect())
