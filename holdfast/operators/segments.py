"""Model metrics per customer segment, for fairness analysis.

All segments of all dimensions are evaluated in a single aggregation. ``by`` lists the columns that
identify a model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.defaults import MIN_SUPPORT
from holdfast.functions.numbers import round_for_comparison
from holdfast.functions.quality import confusion_counts, precision_recall_f1
from holdfast.operators.curves import (
    average_precision,
    filter_labelled_scores,
    threshold_counts,
)
from holdfast.operators.ordering import with_rank
from holdfast.operators.parameters import with_parameters
from holdfast.operators.reshape import unpivot_columns
from holdfast.schema import SEGMENT_DIMENSIONS

METRICS = ("pr_auc", "precision", "recall", "f1")


def explode_segments(
    scores: DataFrame, by: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Explode each labelled score into one row per ``dimension`` with a non-null ``segment``."""
    id_cols = [*by, "churn", "score"]
    unpivoted_df = unpivot_columns(
        filter_labelled_scores(scores),
        id_cols,
        dimensions,
        "string",
        ("dimension", "segment"),
    )
    return unpivoted_df.filter(F.col("segment").isNotNull())


def compute_segment_support(
    scores: DataFrame,
    by: Sequence[str],
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Count rows and churners per segment, and flag the segments that meet ``min_support``."""
    return (
        explode_segments(scores, by, dimensions)
        .groupBy(*by, "dimension", "segment")
        .agg(F.count("*").alias("support"), F.sum("churn").alias("churners"))
        .withColumn("reported", F.col("support") >= min_support)
    )


def compute_segment_metrics(
    scores: DataFrame,
    thresholds: DataFrame,
    by: Sequence[str],
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Compute each segment's average precision and its metrics at the model's ``threshold``.

    Segments below ``min_support`` are dropped. ``segment_rank`` ranks the rest by descending
    average precision within each model and dimension, and ``segments`` is the number ranked.
    """
    group_keys = [*by, "dimension", "segment"]
    counts = threshold_counts(explode_segments(scores, by, dimensions), group_keys)
    model_thresholds = thresholds.select(*by, F.col("threshold").alias("chosen"))
    is_predicted_positive = F.col("threshold") >= F.col("chosen")
    metrics_df = (
        with_parameters(counts, model_thresholds, by)
        .groupBy(*group_keys)
        .agg(
            F.max("chosen").alias("threshold"),
            F.sum(F.col("churners") + F.col("others")).alias("support"),
            average_precision().alias("pr_auc"),
            F.sum(F.when(is_predicted_positive, F.col("churners")).otherwise(0)).alias(
                "tp"
            ),
            F.sum(F.when(is_predicted_positive, F.col("others")).otherwise(0)).alias(
                "fp"
            ),
            F.sum(F.when(~is_predicted_positive, F.col("churners")).otherwise(0)).alias(
                "fn"
            ),
        )
        .filter(F.col("support") >= min_support)
        .select(*group_keys, "threshold", "support", "pr_auc", *precision_recall_f1())
    )
    sort_keys = [-round_for_comparison(F.col("pr_auc")), F.col("segment")]
    return with_rank(metrics_df, [*by, "dimension"], sort_keys, "rank").select(
        *metrics_df.columns,
        F.col("rank").cast("int").alias("segment_rank"),
        F.col("all_rank").cast("int").alias("segments"),
    )


def select_top_bottom_segments(metrics_df: DataFrame, n: int = 3) -> DataFrame:
    """Select the top and bottom ``n`` segments by rank. With few segments, the two sets overlap."""
    rank = F.col("segment_rank")
    sides = F.array(
        F.when(rank <= n, "top"), F.when(rank > F.col("segments") - n, "bottom")
    )
    return metrics_df.withColumn("side", F.explode(F.array_compact(sides)))


def compute_metric_gaps(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each metric's range across a dimension's segments and find the worst segment."""
    value = F.col("value")
    return (
        unpivot_columns(
            metrics_df,
            [*by, "dimension", "segment"],
            METRICS,
            "double",
            ("metric", "value"),
        )
        .groupBy(*by, "dimension", "metric")
        .agg(
            F.count("*").cast("int").alias("segments"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            (F.max(value) - F.min(value)).alias("gap"),
            F.min_by("segment", F.struct(round_for_comparison(value), "segment")).alias(
                "worst_segment"
            ),
        )
    )


def compute_segment_confusion(
    scores: DataFrame,
    by: Sequence[str],
    threshold: float,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per segment at a fixed threshold.

    Segments below ``min_support`` are dropped. ``scores`` can be a streaming DataFrame.
    """
    return (
        explode_segments(scores, by, dimensions)
        .groupBy(*by, "dimension", "segment")
        .agg(F.count("*").alias("support"), *confusion_counts(threshold))
        .filter(F.col("support") >= min_support)
        .drop("tn")
        .select("*", *precision_recall_f1())
    )


def compute_segment_calibration(
    scores: DataFrame, by: Sequence[str], dimension: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute the mean score, observed churn rate, confidence and Brier score per segment."""
    score = F.col("score")
    return (
        filter_labelled_scores(scores)
        .filter(F.col(dimension).isNotNull())
        .groupBy(*by, dimension)
        .agg(
            F.count("*").alias("support"),
            F.avg(score).alias("mean_score"),
            F.avg("churn").alias("churn_share"),
            F.avg(F.greatest(score, 1 - score)).alias("confidence"),
            F.avg((score - F.col("churn")) ** 2).alias("brier"),
        )
        .filter(F.col("support") >= min_support)
    )
