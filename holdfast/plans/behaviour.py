"""Exploratory analysis of customer purchase behaviour, ahead of model training."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.gaps import category_rhythm, kaplan_meier_curve, purchase_rhythm
from holdfast.operators.orders import filter_orders_as_of, latest_cutoff
from holdfast.operators.profiling import (
    churn_by_category,
    churn_correlations,
    estimate_active_customers,
    estimate_medians,
    monthly_cohorts,
    profile_columns,
)
from holdfast.operators.rfm import compute_rfm_scores
from holdfast.plans.inputs import market_orders, load_training_customers


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values per order column to plan imputation and encoding width."""
    return profile_columns(market_orders(spark, data_dir))


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean, median, max and latest gap between orders as of the cutoff."""
    orders = market_orders(spark, data_dir)
    return purchase_rhythm(filter_orders_as_of(orders, latest_cutoff(orders)))


def category_repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize repurchase intervals per category to validate the churn horizon for each."""
    return category_rhythm(market_orders(spark, data_dir))


def repurchase_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for the number of days until the next order."""
    return kaplan_meier_curve(market_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's retention rate by months since the first order."""
    return monthly_cohorts(market_orders(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend as of the cutoff."""
    orders = market_orders(spark, data_dir)
    return compute_rfm_scores(orders, latest_cutoff(orders))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and browsing metrics by device, city and other categorical features."""
    return churn_by_category(load_training_customers(spark, data_dir))


def feature_churn_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's mean per class and its correlation with churn."""
    return churn_correlations(load_training_customers(spark, data_dir))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation medians in a single pass."""
    return estimate_medians(load_training_customers(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 60-day counts of distinct customers who placed an order."""
    return estimate_active_customers(market_orders(spark, data_dir))
