"""Loaders for the input tables and the derived customer tables shared across jobs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.defaults import HORIZON_DAYS
from holdfast.functions.times import instant
from holdfast.models.linear import LinearModel
from holdfast.operators.features import (
    build_snapshot,
    build_current_features,
    build_features_as_of,
)
from holdfast.operators.labels import churn_label, label_customers
from holdfast.operators.orders import latest_cutoff, latest_order_date
from holdfast.operators.sampling import with_split
from holdfast.sources.tables import collect_config_rows, read_table
from holdfast.sources.workspace import materialize


def market_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order export."""
    return read_table(spark, data_dir, "market_orders")


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model scores and true labels for the holdout set."""
    return read_table(spark, data_dir, "holdout_scores")


def deployed_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the production model."""
    return LinearModel(read_table(spark, data_dir, "deployed_model"))


def load_snapshot_cutoffs(spark: SparkSession, data_dir: str) -> list[datetime]:
    """Load the periodic snapshot cutoffs in ascending order."""
    cutoffs_df = read_table(spark, data_dir, "snapshot_cutoffs")
    return sorted(row.cutoff for row in collect_config_rows(cutoffs_df, "cutoffs"))


def load_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's customers and churn labels, without features."""
    orders = market_orders(spark, data_dir)
    return label_customers(orders, latest_cutoff(orders))


def load_training_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled snapshot as of the latest cutoff."""
    return build_snapshot(market_orders(spark, data_dir))


def load_split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the labelled snapshot with split and fold assignments."""
    return materialize(with_split(load_training_customers(spark, data_dir)))


def load_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current customer features for scoring."""
    return build_current_features(market_orders(spark, data_dir))


def load_training_and_current(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Build the given features for training and current customers in one pass over the orders."""
    orders = market_orders(spark, data_dir)
    current_cutoff = latest_order_date(orders)
    train_cutoff = current_cutoff and current_cutoff - timedelta(days=HORIZON_DAYS)
    snapshots = materialize(
        build_features_as_of(orders, [train_cutoff, current_cutoff], features=features)
    )
    train_df, current_df = (
        snapshots.filter(F.col("cutoff") == instant(cutoff))
        for cutoff in (train_cutoff, current_cutoff)
    )
    columns = ["customer_id", *features]
    return train_df.select(*columns, churn_label().alias("churn")), current_df.select(
        *columns
    )
