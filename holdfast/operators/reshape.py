"""Helpers for unpivoting columns to long format so they can share a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql_text import (
    sql_array,
    quoted,
    sql_string_array,
    text_literal,
)


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    data_type: str,
    output_cols: tuple[str, str] = ("feature", "value"),
) -> DataFrame:
    """Unpivot ``value_cols`` into one (name, value) row per input row and column, keeping nulls."""
    name_col, value_col = output_cols
    entries = sql_array(
        f"named_struct('name', {text_literal(name)}, 'value', CAST({quoted(name)} AS {data_type}))"
        for name in value_cols
    )
    typed_entries = f"CAST({entries} AS array<struct<{name_col}: string, {value_col}: {data_type}>>)"
    return df.selectExpr(*map(quoted, id_cols), f"inline({typed_entries})")


def create_names_df(
    spark: SparkSession, names: Sequence[str], column: str = "feature"
) -> DataFrame:
    """Create a DataFrame with one row per name, so reports can include names with no data."""
    return spark.range(1).selectExpr(f"explode({sql_string_array(names)}) AS {column}")


def count_categories(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count rows per group, ``feature`` and non-null ``category`` (cast to string)."""
    unpivoted_df = unpivot_columns(df, by, columns, "string", ("feature", "category"))
    return (
        unpivoted_df.filter(F.col("category").isNotNull())
        .groupBy(*by, "feature", "category")
        .count()
    )


def most_frequent(feature: str) -> Column:
    """Aggregate ``count_categories`` output to a feature's mode, taking the smallest on ties."""
    sort_key = F.struct(-F.col("count"), "category")
    return F.min(F.when(F.col("feature") == feature, sort_key))["category"]
