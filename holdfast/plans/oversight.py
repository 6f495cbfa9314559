"""Monthly performance monitoring for the deployed model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.defaults import RISK_THRESHOLD
from holdfast.functions.numbers import round_for_comparison
from holdfast.functions.quality import confusion_counts, precision_recall_f1, prediction
from holdfast.functions.times import instant
from holdfast.operators.curves import average_precision, threshold_counts
from holdfast.operators.features import build_periodic_snapshots
from holdfast.plans.inputs import deployed_model, market_orders, load_snapshot_cutoffs
from holdfast.plans.snapshots import overwrite_cutoff_partitions
from holdfast.sources.tables import write_table
from holdfast.sources.workspace import result_folder


def monitor_deployed_model(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = RISK_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Write active customers' scores for each cutoff, then write and return the monthly report.

    Rerunning with the same ``output`` overwrites the history partitions for the configured cutoffs.
    This picks up new months, newly matured labels and late-arriving orders without duplicates.
    """
    output = output or result_folder(spark, "monitor")
    cutoffs = load_snapshot_cutoffs(spark, data_dir)
    snapshots = build_periodic_snapshots(market_orders(spark, data_dir), cutoffs)
    prediction_col = prediction(threshold).alias("prediction")
    scores = deployed_model(spark, data_dir).score(snapshots)
    scores = scores.select(
        "cutoff", "customer_id", "log_odds", "score", prediction_col, "churn"
    )
    history = overwrite_cutoff_partitions(scores, cutoffs, f"{output}/history")
    return write_table(monthly_report(history, cutoffs, threshold), f"{output}/report")


def monthly_report(
    history: DataFrame, cutoffs: Sequence[datetime], threshold: float
) -> DataFrame:
    """Return prediction counts per cutoff, with evaluation metrics where labels are available.

    A customer counts as newly flagged unless also flagged at the preceding cutoff in ``cutoffs``.
    """
    cutoff_array = F.array(*map(instant, sorted(cutoffs))).cast("array<timestamp_ntz>")
    month = F.col("month")
    is_flagged = F.col("prediction") == 1
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    was_flagged = (
        F.lag(F.when(is_flagged, month)).over(customer_window).eqNullSafe(month - 1)
    )
    prediction_stats = (
        history.withColumn("month", F.array_position(cutoff_array, F.col("cutoff")))
        .filter(month > 0)
        .withColumn("is_new", is_flagged & ~was_flagged)
        .groupBy("cutoff")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if("is_new").alias("newly_flagged"),
            F.avg("score").alias("mean_score"),
            *confusion_counts(threshold),
        )
        .select("*", *precision_recall_f1())
    )
    # Rank by log-odds to distinguish scores that round to 0 or 1.
    ranking = history.select(
        "cutoff", "churn", round_for_comparison(F.col("log_odds")).alias("score")
    )
    ranking_metrics = (
        threshold_counts(ranking, ["cutoff"])
        .groupBy("cutoff")
        .agg(F.sum("churners").alias("churners"), average_precision().alias("pr_auc"))
    )
    has_labels = F.col("churners").isNotNull()
    metric_cols = [
        F.when(has_labels, F.col(name)).alias(name)
        for name in ("precision", "recall", "f1")
    ]
    summary_cols = [
        "customers",
        "flagged",
        "newly_flagged",
        "mean_score",
        "churners",
        "pr_auc",
    ]
    return prediction_stats.join(ranking_metrics, "cutoff", "left").select(
        "cutoff", *summary_cols, *metric_cols
    )
