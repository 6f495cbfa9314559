"""Prepare encoded customer features as MLlib input."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.vectors import sparse_vector
from holdfast.sources.workspace import measure_size

ROWS_PER_PARTITION = 50_000
MAX_PARTITIONS = 20_000


def single_precision_numbers() -> Column:
    """Round ``numbers`` to float32 precision, dropping low bits that vary with summation order."""
    return F.col("numbers").cast("array<float>").cast("array<double>")


def input_positions() -> Column:
    """Return the ascending vector indices of a row's numeric and active one-hot features."""
    numeric_indices = F.transform(F.array_compact("numbers"), lambda _, index: index)
    return F.concat(numeric_indices, F.array_compact("categories"))


def input_values() -> Column:
    """Return the feature values corresponding to ``input_positions``."""
    indicators = F.array_repeat(F.lit(1.0), F.size(F.array_compact("categories")))
    return F.concat(F.array_compact("numbers"), indicators)


def input_vector() -> Column:
    """Build the sparse MLlib ``features`` vector from an encoded row."""
    return sparse_vector(F.col("width"), input_positions(), input_values()).alias(
        "features"
    )


def count_training_rows(train_df: DataFrame) -> int:
    """Count the materialized training rows, raising ``ValueError`` if there are none."""
    if not (count := measure_size(train_df).rows):
        raise ValueError("There are no customers to train on")
    return count


def partition_count(row_count: int) -> int:
    """Return the number of partitions to use for iterative training."""
    return min(math.ceil(row_count / ROWS_PER_PARTITION), MAX_PARTITIONS)


def repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Round encoded rows, repartition by ``customer_id`` and sort each partition by all columns.

    MLlib's bootstrap samples and sums depend on partitioning and row order. Fixing both makes
    training reproducible regardless of file order or cluster size.
    """
    rounded = df.withColumn("numbers", single_precision_numbers())
    repartitioned = rounded.repartition(partition_count(row_count), "customer_id")
    return repartitioned.sortWithinPartitions(
        "customer_id", *df.drop("customer_id").columns
    )
