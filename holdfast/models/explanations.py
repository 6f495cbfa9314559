"""Explain customer scores using the model's per-feature ``contributions``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.defaults import RISK_THRESHOLD
from holdfast.functions.numbers import round_for_comparison
from holdfast.models.candidates import Model
from holdfast.operators.ordering import with_rank


def largest_contributions(top_n: int) -> Column:
    """Return a customer's ``top_n`` contributions, descending, breaking ties by feature name."""
    sorted_entries = F.sort_array(
        F.transform(
            "contributions",
            lambda entry: F.struct(
                -round_for_comparison(entry["contribution"]), entry.alias("entry")
            ),
        )
    )
    return F.slice(sorted_entries["entry"], 1, top_n)


def top_reasons(model: Model, customers: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the features that increase each customer's risk the most, ranked from 1."""
    return (
        model.contributions(customers)
        .select(
            "customer_id",
            F.posexplode(largest_contributions(top_n)).alias("place", "entry"),
        )
        .select("customer_id", (F.col("place") + 1).alias("reason_rank"), "entry.*")
    )


def rank_features(
    model: Model, customers: DataFrame, threshold: float = RISK_THRESHOLD
) -> DataFrame:
    """Rank features by mean absolute contribution, and report the mean for flagged customers."""
    contribution = F.col("contribution")
    feature_stats = (
        model.contributions(customers)
        .select("score", F.inline("contributions"))
        .groupBy("feature")
        .agg(
            F.avg(F.abs(contribution)).alias("mean_abs_contribution"),
            F.avg(F.when(F.col("score") >= threshold, contribution)).alias(
                "flagged_contribution"
            ),
        )
    )
    sort_keys = [
        -round_for_comparison(F.col("mean_abs_contribution")),
        F.col("feature"),
    ]
    ranked = with_rank(feature_stats, [], sort_keys, "rank")
    return ranked.select(
        *feature_stats.columns, F.col("rank").cast("int").alias("driver_rank")
    )
