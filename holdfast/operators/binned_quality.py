"""Histogram-based estimates of average precision and the best-F1 threshold, with bounded error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import safe_divide
from holdfast.operators.curves import (
    best_f1_summary,
    class_counts,
    filter_labelled_scores,
    threshold_counts,
)
from holdfast.operators.skew import lookup_join
from holdfast.sources.workspace import materialize


def estimate_quality(
    scores: DataFrame, by: Sequence[str], tolerance: float = 0.002, bins: int = 16_384
) -> DataFrame:
    """Estimate each model's average precision and best F1 within ``tolerance``.

    To avoid sorting scores, one pass counts both classes in equal-width bins of [0, 1]. The order
    within a bin is unknown, but the best- and worst-case orderings bound both metrics. If scores
    are concentrated in a few bins and the bounds are too wide, that model is evaluated exactly.
    """
    estimates = materialize(_bounded_estimates(scores, by, bins))
    within_tolerance = F.col("error") <= tolerance
    accepted_estimates = estimates.filter(within_tolerance).drop("error")
    fallback_keys = estimates.filter(~within_tolerance).select(*by)
    if fallback_keys.isEmpty():
        return accepted_estimates
    counts = threshold_counts(lookup_join(scores, fallback_keys, by, "left_semi"), by)
    exact_metrics = best_f1_summary(counts, by).select(
        *by,
        "support",
        (F.col("tp") + F.col("fn")).alias("churners"),
        F.col("pr_auc").alias("approx_ap"),
        "threshold",
        F.col("f1").alias("approx_f1"),
    )
    return accepted_estimates.unionByName(exact_metrics)


def _bounded_estimates(scores: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    clamped = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    cumulative_window = Window.partitionBy(*by).orderBy(F.desc("bin"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        filter_labelled_scores(scores)
        .groupBy(*by, F.floor(clamped * bins).alias("bin"))
        .agg(
            *class_counts(),
            F.min("score").alias("lowest"),
            F.max("score").alias("highest"),
        )
        .withColumns(
            {
                "tp": F.sum("churners").over(cumulative_window),
                "fp": F.sum("others").over(cumulative_window),
                "all_tp": F.sum("churners").over(full_window),
            }
        )
    )
    churners, tp, fp, all_tp = map(F.col, ("churners", "tp", "fp", "all_tp"))
    has_distinct_scores = F.col("lowest") < F.col("highest")
    min_tp = F.when(has_distinct_scores, tp - churners + 1).otherwise(tp)
    min_fp = F.when(has_distinct_scores, fp - F.col("others")).otherwise(fp)
    ap_low = safe_divide(
        F.sum(churners * safe_divide(min_tp, min_tp + fp)), F.sum(churners)
    )
    ap_high = safe_divide(
        F.sum(churners * safe_divide(tp, tp + min_fp)), F.sum(churners)
    )
    f1 = safe_divide(2 * tp, tp + fp + all_tp)
    f1_high = safe_divide(2 * tp, tp + min_fp + all_tp)
    return histogram.groupBy(*by).agg(
        F.max(tp + fp).alias("support"),
        F.sum(churners).alias("churners"),
        ((ap_low + ap_high) / 2).alias("approx_ap"),
        F.max_by("lowest", F.struct(f1, -F.col("lowest"))).alias("threshold"),
        F.max(f1).alias("approx_f1"),
        F.greatest((ap_high - ap_low) / 2, F.max(f1_high) - F.max(f1)).alias("error"),
    )
