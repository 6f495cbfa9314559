"""Aggregate orders into customer-level feature snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.defaults import HORIZON_DAYS
from holdfast.functions.times import instant
from holdfast.operators.features import (
    build_periodic_snapshots,
    build_snapshot,
    build_features_as_of,
)
from holdfast.operators.orders import (
    summarize_order_coverage,
    filter_orders_as_of,
    latest_cutoff,
)
from holdfast.plans.inputs import (
    load_current_customers,
    market_orders,
    load_snapshot_cutoffs,
)
from holdfast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from holdfast.sources.tables import write_table
from holdfast.sources.workspace import materialize, result_folder

PROFILE_FEATURES = ("age", *CATEGORICAL_FEATURES)
ORDER_STATISTICS = tuple(
    name for name in NUMERIC_FEATURES if name not in ("age", "recency_days")
)


def customer_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon_days: int = HORIZON_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Write and return the training table with each customer's 19 features and churn label."""
    output = output or result_folder(spark, "snapshot")
    snapshot = build_snapshot(market_orders(spark, data_dir), horizon_days)
    return write_table(snapshot, f"{output}/snapshot")


def current_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 19 features as of the latest order date, without a label."""
    return load_current_customers(spark, data_dir)


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference date and cutoff, with pre- and post-cutoff order and customer counts."""
    return summarize_order_coverage(market_orders(spark, data_dir))


def history_orders(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return the orders as of the cutoff, for building features without data leakage."""
    output = output or result_folder(spark, "history")
    orders = market_orders(spark, data_dir)
    return write_table(
        filter_orders_as_of(orders, latest_cutoff(orders)), f"{output}/history"
    )


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, totals and means as of the cutoff."""
    return _history_features(market_orders(spark, data_dir), ORDER_STATISTICS)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's median age and most frequent categories as of the cutoff."""
    return _history_features(market_orders(spark, data_dir), PROFILE_FEATURES)


def _history_features(orders: DataFrame, features: Sequence[str]) -> DataFrame:
    cutoff = latest_cutoff(orders)
    customers = build_features_as_of(
        filter_orders_as_of(orders, cutoff), [cutoff], features=features
    )
    return customers.select("customer_id", *features)


def periodic_snapshots(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return a labelled snapshot of the active customers at each configured cutoff."""
    output = output or result_folder(spark, "periodic")
    orders = market_orders(spark, data_dir)
    cutoffs = load_snapshot_cutoffs(spark, data_dir)
    return store_periodic_snapshots(orders, cutoffs, f"{output}/snapshots")


def store_periodic_snapshots(
    orders: DataFrame,
    cutoffs: Sequence[datetime],
    path: str,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build snapshots for ``cutoffs``, overwrite their partitions and return the full table."""
    return overwrite_cutoff_partitions(
        build_periodic_snapshots(orders, cutoffs, horizon_days), cutoffs, path
    )


def overwrite_cutoff_partitions(
    df: DataFrame, cutoffs: Sequence[datetime], path: str
) -> DataFrame:
    """Overwrite only the partitions for ``cutoffs`` and return the full table."""
    period_by_cutoff = {
        cutoff: cutoff.isoformat().replace(":", "-") for cutoff in cutoffs
    }
    period_map = F.map_from_arrays(
        F.array(*map(instant, period_by_cutoff)).cast("array<timestamp_ntz>"),
        F.lit(list(period_by_cutoff.values())).cast("array<string>"),
    )
    df = materialize(df)
    (
        df.withColumn("period", period_map[F.col("cutoff")])
        .hint("rebalance", "period")
        .write.partitionBy("period")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite")
    )
    # Dynamic partition overwrite leaves stale rows for cutoffs that are now empty, so clear them.
    written_cutoffs = {row.cutoff for row in df.select("cutoff").distinct().collect()}
    for cutoff in period_by_cutoff.keys() - written_cutoffs:
        write_table(df.limit(0), f"{path}/period={period_by_cutoff[cutoff]}")
    return df.sparkSession.read.schema(df.schema).parquet(path).drop("period")
