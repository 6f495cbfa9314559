"""Storage for a run's intermediate tables, its results and the code shipped to executors.

Intermediate tables are written to the shared folder set by ``spark.checkpoint.dir``. Nothing is
stored on executor-local disks, so intermediate results survive executor loss.
"""

import io
import logging
import re
import threading
import time
import uuid
import weakref
import zipfile
from pathlib import Path
from typing import NamedTuple

from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql_text import quoted
from holdfast.sources.tables import write_bytes

RESULTS_SETTING = "spark.holdfast.results.dir"

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}
_BYTES_PER_FIELD = 16


class TableSize(NamedTuple):
    """A table's exact row count and estimated in-memory size."""

    rows: int
    bytes: int


_log = logging.getLogger(__name__)
_materialized_sizes: weakref.WeakKeyDictionary[DataFrame, TableSize | None] = (
    weakref.WeakKeyDictionary()
)
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It may be left unset only in local mode, where it defaults to the application's folder under
    ``spark.local.dir``, which Spark removes when the session stops.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not _is_single_process(sc):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = f"file:{SparkFiles.getRootDirectory()}/scratch"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def result_folder(spark: SparkSession, job_name: str) -> str:
    """Generate and log a unique default output path for a job."""
    run_id = f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    folder = f"{_results_root(spark).rstrip('/')}/{job_name}/{run_id}"
    _log.warning("No output folder was given; writing to %s", folder)
    return folder


def _results_root(spark: SparkSession) -> str:
    """Return the root folder for job results.

    Prefer ``spark.holdfast.results.dir``, then the warehouse, so that scratch data can be expired
    separately. Skip Spark's default warehouse, which is in one machine's working directory.
    """
    if root := spark.conf.get(RESULTS_SETTING, None):
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if not re.fullmatch("file:.*/spark-warehouse/?", warehouse):
        return warehouse
    if _is_single_process(spark.sparkContext):
        return f"file:{Path(SparkFiles.getRootDirectory()).parents[1]}/holdfast-results"
    return f"{get_shared_folder(spark)}/results"


def _is_single_process(sc: SparkContext) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", sc.master))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent.parent
    with _ship_lock:
        # A package imported from an archive was already distributed through ``--py-files``.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = f"{fresh_folder(spark, package_dir.name)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_contexts.add(sc)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage, unless already materialized."""
    if df not in _materialized_sizes:
        get_shared_folder(df.sparkSession)
        df = df.checkpoint()
        _materialized_sizes[df] = None
    return df


def stage_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize the DataFrame as Parquet, so reads of wide tables can use column pruning."""
    path = fresh_folder(df.sparkSession, prefix)
    df.write.parquet(path, compression="zstd")
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_sizes[staged_df] = None
    return staged_df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small materialized DataFrame across all cores before compute-heavy work.

    This is a no-op if it is not materialized or already has enough partitions, as large ones do.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        df in _materialized_sizes and df.rdd.getNumPartitions() < parallelism
    )
    return df.repartition(parallelism) if needs_repartition else df


def measure_size(df: DataFrame) -> TableSize:
    """Return the size of a materialized DataFrame, cached because its data cannot change."""
    if _materialized_sizes[df] is None:
        length_expr = " + ".join(
            _byte_length_expr(name, dtype) for name, dtype in df.dtypes
        )
        count, variable_bytes = df.selectExpr(
            "count(*)", f"zeroifnull(sum({length_expr}))"
        ).collect()[0]
        _materialized_sizes[df] = TableSize(
            count, variable_bytes + count * len(df.columns) * _BYTES_PER_FIELD
        )
    return _materialized_sizes[df]


def _byte_length_expr(name: str, dtype: str) -> str:
    if dtype in _FIXED_WIDTH_TYPES:
        return "0L"
    if dtype.removeprefix("array<").removesuffix(">") in _FIXED_WIDTH_TYPES:
        return f"8L * zeroifnull(array_size({quoted(name)}))"
    value = quoted(name) if dtype in ("string", "binary") else f"string({quoted(name)})"
    return f"bigint(zeroifnull(octet_length({value})))"
