"""Jobs that compute and audit churn labels and measure sensitivity to the label definition."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.labels import (
    audit_recency,
    churn_label,
    class_shares,
    compare_horizons,
    explain_labels,
    label_customers,
    get_retaining_orders,
)
from holdfast.operators.orders import latest_cutoff
from holdfast.plans.inputs import load_labelled_customers, market_orders


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's label with their last order, horizon end and orders in the horizon."""
    orders = market_orders(spark, data_dir)
    return explain_labels(orders, latest_cutoff(orders))


def lookahead_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that cause a customer to be labelled as retained."""
    orders = market_orders(spark, data_dir)
    cutoff = latest_cutoff(orders)
    return get_retaining_orders(orders, label_customers(orders, cutoff), cutoff)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of churned and retained customers."""
    return class_shares(load_labelled_customers(spark, data_dir))


def cutoff_anchored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's labels with the horizon anchored at the cutoff and at the last order."""
    return load_labelled_customers(spark, data_dir).select(
        "customer_id",
        "next_order_date",
        churn_label(anchor="cutoff").alias("churn_from_cutoff"),
        churn_label(anchor="last_order").alias("churn_from_last_order"),
    )


def recency_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage from recency alone, which is the baseline a model must beat."""
    return audit_recency(load_labelled_customers(spark, data_dir))


def horizon_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for horizons of 30, 60, 90 and 120 days."""
    return compare_horizons(market_orders(spark, data_dir))
