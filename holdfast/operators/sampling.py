"""Exact-size stratified splits, cross-validation folds and class weights."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.defaults import NUM_FOLDS, SEED, TEST_FRACTION
from holdfast.operators.labels import count_by_class
from holdfast.operators.ordering import with_rank
from holdfast.operators.parameters import with_parameters
from holdfast.sources.workspace import materialize, measure_size


def with_split(
    customers: DataFrame,
    test_fraction: float = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a train/test ``split`` and, for training rows, a ``fold``, both stratified by class.

    Each class is ordered by a seeded hash of the customer ID, so the result is independent of row
    order, partitioning and task retries. The first rows of each class are held out and the rest
    are assigned to folds round-robin, with churners continuing from the last non-churner.
    """
    if not 0 <= test_fraction < 1:
        raise ValueError(
            f"The test share must be at least 0 and below 1, not {test_fraction}"
        )
    customers = materialize(customers)
    class_counts = {0: 0, 1: 0} | count_by_class(customers)
    holdout_quotas = compute_holdout_quotas(class_counts, test_fraction)
    fold_offsets = {0: 0, 1: class_counts[0] - holdout_quotas[0]}

    sort_keys = [F.xxhash64(F.lit(seed), "customer_id"), F.col("customer_id")]
    class_train_index = F.col("place") - 1 - _value_by_class(holdout_quotas)
    global_train_index = class_train_index + _value_by_class(fold_offsets)
    split_cols = {
        "split": F.when(class_train_index >= 0, "train").otherwise("test"),
        "fold": F.when(class_train_index >= 0, global_train_index % num_folds).cast(
            "int"
        ),
    }
    ranked_df = with_rank(customers, ["churn"], sort_keys, "place")
    return ranked_df.withColumns(split_cols).select(*customers.columns, *split_cols)


def stratified_sample(
    customers: DataFrame, max_rows: int | None, seed: int = SEED
) -> DataFrame:
    """Return a seeded stratified sample of at most ``max_rows`` customers, or all if it is None."""
    customers = materialize(customers)
    if max_rows is None or measure_size(customers).rows <= max_rows:
        return customers
    quotas = _allocate_quotas({0: 0, 1: 0} | count_by_class(customers), max_rows)
    sort_keys = [F.xxhash64("customer_id", F.lit(seed)), F.col("customer_id")]
    ranked_df = with_rank(customers, ["churn"], sort_keys, "_place")
    sampled_df = ranked_df.filter(F.col("_place") <= _value_by_class(quotas))
    return materialize(sampled_df.drop("_place", "all__place"))


def compute_holdout_quotas(
    class_counts: Mapping[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate the test set size, rounded up, across classes by the largest remainder method."""
    return _allocate_quotas(
        class_counts,
        math.ceil(sum(class_counts.values()) * Fraction(str(test_fraction))),
    )


def _allocate_quotas(
    class_counts: Mapping[int, int], sample_size: int
) -> dict[int, int]:
    total = sum(class_counts.values())
    exact_quotas = {
        label: Fraction(sample_size * count, total or 1)
        for label, count in class_counts.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    labels_by_remainder = sorted(
        class_counts, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in labels_by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _value_by_class(values: Mapping[int, int]) -> Column:
    return F.when(F.col("churn") == 1, values[1]).otherwise(values[0])


def filter_train(customers: DataFrame) -> DataFrame:
    """Return the customers in the training split."""
    return customers.filter(F.col("split") == "train")


def filter_holdout(customers: DataFrame) -> DataFrame:
    """Return the customers in the test split."""
    return customers.filter(F.col("split") == "test")


def with_class_weights(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a balanced class ``weight`` within each group: rows / (classes * rows in the class)."""
    total, num_churners = F.count("*"), F.sum("churn")
    num_classes = F.max("churn") - F.min("churn") + 1
    weights = customers.groupBy(*by).agg(
        F.try_divide(total, num_classes * num_churners).alias("_churned"),
        F.try_divide(total, num_classes * (total - num_churners)).alias("_retained"),
    )
    weight = F.when(F.col("churn") == 1, F.col("_churned")).otherwise(
        F.col("_retained")
    )
    weighted_df = with_parameters(customers, weights, by).withColumn("weight", weight)
    return weighted_df.drop("_churned", "_retained")
