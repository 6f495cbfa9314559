"""Jobs that evaluate each model's ranking and classification performance on the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.defaults import RISK_THRESHOLD
from holdfast.models.calibration import Calibration
from holdfast.operators import curves
from holdfast.operators.binned_quality import estimate_quality
from holdfast.plans.inputs import holdout_scores
from holdfast.plans.reports import write_quality_reports
from holdfast.sources.workspace import result_folder

MODEL_KEYS = ("model_name",)


def evaluate_holdout(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all evaluation reports and return each model's summary at its best-F1 threshold."""
    output = output or result_folder(spark, "evaluation")
    return write_quality_reports(holdout_scores(spark, data_dir), MODEL_KEYS, output)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at every distinct score."""
    return curves.precision_recall_curve(
        _holdout_threshold_counts(spark, data_dir), MODEL_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's true and false positive rates at every distinct score."""
    return curves.roc_points(_holdout_threshold_counts(spark, data_dir), MODEL_KEYS)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision, along with the churn rate and ROC AUC."""
    return curves.ranking_metrics(
        _holdout_threshold_counts(spark, data_dir), MODEL_KEYS
    )


def precision_target_threshold(
    spark: SparkSession, data_dir: str, *, target: float = 0.75
) -> DataFrame:
    """Find each model's threshold that maximizes recall while meeting the target precision."""
    return curves.threshold_for_precision(
        _holdout_threshold_counts(spark, data_dir), MODEL_KEYS, target
    )


def campaign_budget_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains from contacting the top 10%, 20%, etc. of customers by risk."""
    return curves.cumulative_gains(
        _holdout_threshold_counts(spark, data_dir), MODEL_KEYS
    )


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every scored customer using the corresponding model's best-F1 threshold."""
    scores = holdout_scores(spark, data_dir).select(
        *MODEL_KEYS, "customer_id", "churn", "score"
    )
    summary = curves.best_f1_summary(
        curves.threshold_counts(scores, MODEL_KEYS), MODEL_KEYS
    )
    return curves.apply_thresholds(scores, summary, MODEL_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at the business threshold and at 0.5."""
    return curves.confusion_at_thresholds(
        holdout_scores(spark, data_dir), MODEL_KEYS, [RISK_THRESHOLD, 0.5]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class metrics, accuracy and averages at its best-F1 threshold."""
    return curves.per_class_report(
        curves.best_f1_summary(_holdout_threshold_counts(spark, data_dir), MODEL_KEYS),
        MODEL_KEYS,
    )


def approx_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's average precision and best threshold to within 0.002 in one pass."""
    return estimate_quality(holdout_scores(spark, data_dir), MODEL_KEYS)


def _holdout_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(holdout_scores(spark, data_dir), MODEL_KEYS)


def calibrate_scores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save each model's isotonic calibration, then reload and apply it to distinct scores."""
    path = f"{output or result_folder(spark, 'calibrated')}/calibration"
    by = ["model_name"]
    scores = holdout_scores(spark, data_dir)
    Calibration.fit(scores, by).save(path)
    valid_scores = (
        scores.select(*by, "customer_id", "score").dropna(subset="score").distinct()
    )
    return Calibration.load(spark, path, by).apply(valid_scores)
