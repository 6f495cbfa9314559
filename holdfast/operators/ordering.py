"""Exact running totals, ranks and quantiles within groups of any size.

A window function sorts each group in a single task. To avoid that bottleneck, rows are partitioned
by sort key into ranges of similar size. Running totals are computed within each range and then
offset by the totals of the preceding ranges.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast.functions.numbers import uniform_hash
from holdfast.sources.workspace import materialize, measure_size

RANGE_COLUMN = "_range"
ROWS_PER_RANGE = 100_000
MIN_RANGES = 32
MAX_RANGES = 100_000
SINGLE_RANGE_ROWS = 500

# Oversample the keys: with one sample per range, range sizes would vary tenfold.
_SAMPLES_PER_RANGE = 8


def with_range_ids(df: DataFrame, order_by: Sequence[Column]) -> tuple[DataFrame, int]:
    """Add a ``RANGE_COLUMN`` ID in sort key order and return the DataFrame and range count.

    Range bounds are sampled by hashing the key, so they depend only on the data.
    """
    df = materialize(df)
    sort_key = F.struct(
        *[column.alias(f"part_{i}") for i, column in enumerate(order_by)]
    )
    keyed_df = df.withColumn("_key", sort_key)
    row_count, bounds = measure_size(df).rows, []
    if row_count > SINGLE_RANGE_ROWS:
        target_ranges = min(max(row_count // ROWS_PER_RANGE, MIN_RANGES), MAX_RANGES)
        sample_df = keyed_df.filter(
            uniform_hash(F.col("_key")) < target_ranges * _SAMPLES_PER_RANGE / row_count
        )
        sorted_df = (
            sample_df.select("_key")
            .orderBy("_key")
            .limit(2 * target_ranges * _SAMPLES_PER_RANGE)
        )
        sampled_keys = [key for (key,) in sorted_df.select(F.to_json("_key")).collect()]
        bounds = sampled_keys[_SAMPLES_PER_RANGE - 1 :: _SAMPLES_PER_RANGE]
    return (
        with_bucket_index(keyed_df, "_key", bounds, RANGE_COLUMN).drop("_key"),
        len(bounds) + 1,
    )


def with_bucket_index(
    df: DataFrame, key_col: str, bounds: Sequence[str], output_col: str
) -> DataFrame:
    """Add a bucket index: the number of bounds less than or equal to the struct in ``key_col``.

    ``bounds`` are JSON-encoded structs with the same schema as the key. The binary search is
    unrolled so that whole-stage code generation compiles it with the rest of the stage.
    """
    parsed_bounds = F.from_json(
        F.lit(f"[{','.join(bounds)}]"), ArrayType(df.schema[key_col].dataType)
    )
    df = df.withColumns({"_bounds": F.sort_array(parsed_bounds), output_col: F.lit(0)})
    for bit in reversed(range(max(len(bounds).bit_length(), 1))):
        at_or_above_bound = f"get(_bounds, {output_col} + {2**bit - 1}) <= {key_col}"
        df = df.withColumn(
            output_col, F.expr(f"{output_col} + if({at_or_above_bound}, {2**bit}, 0)")
        )
    return df.drop("_bounds")


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's inclusive running total, and its group total as ``all_<name>``.

    ``by`` columns and amounts must not be null. ``order_by`` is sorted ascending and must be unique
    within each group.
    """
    ranged_df, range_count = with_range_ids(df, [*map(F.col, by), *order_by])
    range_keys = [*by, RANGE_COLUMN]
    range_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    if range_count == 1:
        full_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        group_totals = {
            f"all_{name}": F.sum(amounts[name]).over(full_window) for name in amounts
        }
        return ranged_df.withColumns(running_totals | group_totals).drop(RANGE_COLUMN)

    group_window = Window.partitionBy(*by).orderBy(RANGE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        ranged_df.groupBy(*range_keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *range_keys,
            *[
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in amounts
            ],
            *[F.sum(name).over(full_window).alias(f"all_{name}") for name in amounts],
        )
    )
    return (
        ranged_df.withColumns(running_totals)
        .join(offsets, range_keys)
        .withColumns({name: F.col(f"_before_{name}") + F.col(name) for name in amounts})
        .drop(RANGE_COLUMN, *[f"_before_{name}" for name in amounts])
    )


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based ascending rank within each group, and the group size as ``all_<output_col>``."""
    return with_running_totals(df, by, order_by, {output_col: F.lit(1)})


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    repeats: str | None = None,
) -> DataFrame:
    """Compute the named quantiles per group using linear interpolation.

    Groups with only null values are omitted. ``repeats`` optionally names a frequency weight column.
    """
    value = F.col(column)
    frequency = F.sum(repeats) if repeats else F.count("*")
    value_counts = (
        df.filter(value.isNotNull()).groupBy(*by, column).agg(frequency.alias("count"))
    )
    cumulative_counts = with_running_totals(
        value_counts, by, [value], {"seen": F.col("count")}
    )

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("all_seen") - 1)
        lower = F.min(F.when(F.col("seen") > F.floor(position), value))
        upper = F.min(F.when(F.col("seen") > F.ceil(position), value))
        fraction = F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    return cumulative_counts.groupBy(*by).agg(
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ]
    )
