import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.sharding import (
    assign_shards,
    document_size,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.builders import physical_plan
from tests.comparison import assert_rows
from tests.llm.corpus import documents, make_edge_case_documents

GRID_COLUMNS = ["x", "y"]


def make_grid_df(spark):
    return spark.range(4096).selectExpr(
        "id AS doc_id",
        "repeat('a', int(id * 7 % 90)) AS text",
        "id div 64 AS x",
        "id % 64 AS y",
    )


def assert_shards_contiguous_on_curve(sharded_pdf):
    sorted_pdf = sharded_pdf.sort_values(["shard", "slot"])
    assert sorted_pdf.curve_index.is_monotonic_increasing
    assert (sorted_pdf.slot == sorted_pdf.groupby("shard").cumcount()).all()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shard_bounds_allow_data_skipping_on_either_dimension(spark, tmp_path):
    written_df = write_shards(
        make_grid_df(spark), f"{tmp_path}/shards", GRID_COLUMNS, shards=16
    )
    for bounds in shard_bounds(written_df, ["x", "y"]).collect():
        assert (
            bounds.rows,
            bounds.max_x - bounds.min_x,
            bounds.max_y - bounds.min_y,
        ) == (256, 15, 15)
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 16


def test_sharding_uses_one_shuffle_and_is_independent_of_run_size_and_partitioning(
    spark,
):
    baseline_df = assign_shards(make_grid_df(spark), GRID_COLUMNS, 3)
    assert physical_plan(baseline_df).count("Exchange") == 1
    small_runs_df = assign_shards(
        make_grid_df(spark).repartition(5), GRID_COLUMNS, 3, run_bytes=20_000
    )
    assert_rows(small_runs_df, baseline_df)
    assert (
        max(
            row_count
            for _, row_count in small_runs_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 400
    )


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_shards_stay_balanced_when_duplicates_skew_the_input(spark, balance):
    duplicate_values = {"text": "the same", "x": 5, "y": None}
    is_duplicate = F.col("doc_id") % 3 == 0
    docs_df = make_grid_df(spark).withColumns(
        {
            name: F.when(is_duplicate, value).otherwise(F.col(name))
            for name, value in duplicate_values.items()
        }
    )
    sharded_pdf = (
        assign_shards(docs_df, GRID_COLUMNS, 7, balance)
        .withColumn("bytes", document_size())
        .toPandas()
    )
    assert_shards_contiguous_on_curve(sharded_pdf)
    weights = sharded_pdf.assign(rows=1).groupby("shard")[balance]
    assert weights.ngroups == 7
    assert (weights.sum() - weights.sum().mean()).abs().max() < weights.max().max()


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_identical_rows_are_distributed_across_shards_and_tasks(spark, balance):
    is_duplicate = F.col("doc_id") % 3 == 0
    docs_df = make_grid_df(spark).select(
        [
            F.when(~is_duplicate, F.col(name)).alias(name)
            for name in make_grid_df(spark).columns
        ]
    )
    sharded_df = assign_shards(
        docs_df.repartition(5), GRID_COLUMNS, 7, balance, run_bytes=4_000
    )
    assert_rows(sharded_df.select(*docs_df.columns), docs_df)
    extra_columns = {
        "bytes": document_size(),
        "rows": F.lit(1),
        "task": F.spark_partition_id(),
    }
    sharded_pdf = sharded_df.withColumns(extra_columns).toPandas()
    assert_shards_contiguous_on_curve(sharded_pdf)
    totals = sharded_pdf.groupby("shard")[balance].sum()
    assert (
        len(totals) == 7
        and (totals - totals.mean()).abs().max() < sharded_pdf[balance].max()
    )
    assert (
        sharded_pdf.groupby("task").bytes.sum().max() <= 4_000 + sharded_pdf.bytes.max()
    )


def test_write_shards_preserves_columns_of_edge_case_documents(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)[0]
    written_df = write_shards(
        docs_df, f"{tmp_path}/shards", ["shard", F.length("text")], shards=40
    )
    assert_shards_contiguous_on_curve(written_df.toPandas())
    expected_df = docs_df.drop("shard", "slot", "curve_index")
    assert_rows(written_df.select(*expected_df.columns), expected_df)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), f"{tmp_path}/shards", ["text"], 4).count()
        == 0
    )


def test_sharding_job_writes_all_documents_to_40_balanced_shards(
    spark, small_data, small_texts
):
    sharded_df = jobs.write_document_shards(spark, small_data)
    encoded_texts = {doc_id: text.encode() for doc_id, text in small_texts.items()}
    assert_rows(
        sharded_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        [
            (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
            for doc_id, text in encoded_texts.items()
        ],
    )
    assert_shards_contiguous_on_curve(sharded_pdf := sharded_df.toPandas())
    assert (
        np.ptp(np.bincount(sharded_pdf.shard, minlength=40)) <= 1
        and sharded_pdf.shard.max() == 39
    )
