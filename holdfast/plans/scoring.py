"""Batch inference on current customers with the deployed model. Nothing is fitted on the orders."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.defaults import RISK_THRESHOLD
from holdfast.functions.quality import prediction
from holdfast.models.explanations import rank_features, top_reasons
from holdfast.operators.campaigns import (
    filter_active_customers,
    rank_at_risk,
    aggregate_risk,
)
from holdfast.plans.inputs import load_current_customers, deployed_model
from holdfast.sources.tables import write_csv, write_table
from holdfast.sources.workspace import materialize, result_folder


def score_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = RISK_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Write and return each customer's churn score and prediction at ``threshold``."""
    output = output or result_folder(spark, "scores")
    prediction_col = prediction(threshold).alias("prediction")
    scores = _score_current_customers(spark, data_dir).select(
        "customer_id", "log_odds", "score", prediction_col
    )
    return write_table(scores, f"{output}/scores")


def retention_campaign_list(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = RISK_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Write the ranked list of active at-risk customers as CSV files and return it."""
    output = output or result_folder(spark, "campaign")
    ranked = materialize(
        rank_at_risk(
            filter_active_customers(_score_current_customers(spark, data_dir)),
            threshold,
        )
    )
    write_csv(ranked.orderBy("campaign_rank"), f"{output}/campaign_list")
    return ranked


def risk_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active customers, expected churners and spend at risk by city and device.

    The result includes subtotals.
    """
    return aggregate_risk(
        filter_active_customers(_score_current_customers(spark, data_dir))
    )


def customer_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increase each customer's churn risk the most."""
    return top_reasons(
        deployed_model(spark, data_dir), load_current_customers(spark, data_dir)
    )


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by overall importance and report their contribution among flagged customers."""
    return rank_features(
        deployed_model(spark, data_dir), load_current_customers(spark, data_dir)
    )


def _score_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return deployed_model(spark, data_dir).score(
        load_current_customers(spark, data_dir)
    )
