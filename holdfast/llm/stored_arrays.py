"""Save and load small NumPy models as Parquet tables on any file system Spark supports."""

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from holdfast.sources.tables import collect_config_rows, write_table


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write one row per named array, overwriting any existing model."""
    payloads = []
    for array in arrays.values():
        np.save(buffer := io.BytesIO(), array, allow_pickle=False)
        payloads.append(buffer.getvalue())
    write_table(
        spark.createDataFrame(pa.table({"name": list(arrays), "npy": payloads})), path
    )


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``."""
    rows = collect_config_rows(spark.read.parquet(path), "arrays in a model")
    return {name: np.load(io.BytesIO(payload)) for name, payload in rows}
