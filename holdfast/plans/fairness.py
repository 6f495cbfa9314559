"""Fairness jobs that compare each model's performance across devices and cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import segments
from holdfast.operators.bootstrap import average_precision_intervals
from holdfast.operators.curves import best_f1_summary, threshold_counts
from holdfast.plans.evaluation import MODEL_KEYS
from holdfast.plans.inputs import holdout_scores
from holdfast.plans.reports import segment_reports, write_reports
from holdfast.schema import SEGMENT_DIMENSIONS
from holdfast.sources.workspace import materialize, result_folder

MIN_BOOTSTRAP_SUPPORT = 100


def subgroup_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return per-segment metrics at each model's global best-F1 threshold."""
    scores = holdout_scores(spark, data_dir)
    metrics_df = materialize(_evaluate_segments(scores, *SEGMENT_DIMENSIONS))
    output = output or result_folder(spark, "subgroups")
    write_reports(segment_reports(scores, metrics_df, MODEL_KEYS), output)
    return metrics_df.drop("segments")


def segment_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device and city segment's support and whether it meets the reporting minimum."""
    return segments.compute_segment_support(holdout_scores(spark, data_dir), MODEL_KEYS)


def top_bottom_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top three and bottom three cities by average precision."""
    return segments.select_top_bottom_segments(
        _evaluate_segments(holdout_scores(spark, data_dir), "city")
    ).select(
        *MODEL_KEYS,
        "side",
        F.col("segment").alias("city"),
        F.col("segment_rank").alias("city_rank"),
        "support",
        *segments.METRICS,
    )


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's range across devices and cities, and find the worst segment."""
    metrics_df = _evaluate_segments(
        holdout_scores(spark, data_dir), *SEGMENT_DIMENSIONS
    )
    return segments.compute_metric_gaps(metrics_df, MODEL_KEYS)


def city_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confidence and calibration metrics per city."""
    return segments.compute_segment_calibration(
        holdout_scores(spark, data_dir), MODEL_KEYS, "city"
    )


def bootstrap_ap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's average precision per device.

    The intervals help distinguish real performance gaps from sampling noise.
    """
    scores = holdout_scores(spark, data_dir).filter(F.col("device_type").isNotNull())
    intervals = average_precision_intervals(scores, [*MODEL_KEYS, "device_type"])
    return intervals.filter(F.col("support") >= MIN_BOOTSTRAP_SUPPORT)


def _evaluate_segments(scores: DataFrame, *dimensions: str) -> DataFrame:
    thresholds = best_f1_summary(threshold_counts(scores, MODEL_KEYS), MODEL_KEYS)
    return segments.compute_segment_metrics(scores, thresholds, MODEL_KEYS, dimensions)
