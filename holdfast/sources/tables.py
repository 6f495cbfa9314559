"""I/O for Parquet tables and CSV reports on any Hadoop-compatible file system."""

import os
import re
from collections.abc import Callable, Sequence
from contextlib import closing
from urllib.parse import quote, urlsplit

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession

# Spreadsheet-compatible quoting. Leading and trailing whitespace is preserved, and empty strings
# are written as "" to distinguish them from nulls.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches names other than hidden files and Spark's ``part-`` files.
_NON_PART_FILE_GLOB = "{[^._p]*,p[^a]*,pa[^r]*,par[^t]*,part[^-]*}"

MAX_CONFIG_ROWS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows as Parquet, overwriting any previous table, and read them back."""
    _overwrite_writer(rows, path).parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_once(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at the path, building and writing it unless it is already complete."""
    return (
        spark.read.parquet(path)
        if is_write_complete(spark, path)
        else write_table(build(), path)
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write the rows as CSV files with headers, overwriting any previous output."""
    _overwrite_writer(rows, path).options(**_CSV_DIALECT).csv(path)


def _overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    if unexpected_paths := glob_paths(rows.sparkSession, path, _NON_PART_FILE_GLOB):
        raise FileExistsError(
            f"{path} is not an earlier result: it holds {unexpected_paths[0]}"
        )
    return rows.write.mode("overwrite")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under the folder that match a glob pattern."""
    file_system, glob = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    ]


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return ``spark.sql.files.maxPartitionBytes``, the input limit per task, in bytes."""
    config_value = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    number, unit = re.match(r"\s*(\d+)([kmgt]?)", config_value).groups()
    return int(number) * 1024 ** "bkmgt".index(unit)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a ``qualify_path`` URI with PyArrow, for Python workers that have no JVM access."""
    uri = path if urlsplit(path).scheme else f"file:{os.path.abspath(path)}"
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path has the ``_SUCCESS`` marker of a completed write."""
    return bool(glob_paths(spark, path, "_SUCCESS"))


def collect_config_rows(config_df: DataFrame, description: str) -> list[Row]:
    """Collect a small configuration table, such as a grid or calendar, enforcing a row limit."""
    rows = config_df.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"Expected at most {MAX_CONFIG_ROWS} {description}")
    return rows
