"""Exact ranking metrics and decision thresholds.

Curves and summaries are derived from ``threshold_counts``, the confusion counts with each
distinct score as the threshold. Compute it once and reuse it.
``by`` lists the grouping columns that identify models, folds or segments; it can be empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import nan_to_null, safe_divide
from holdfast.functions.quality import (
    confusion_counts,
    precision_recall_f1,
    prediction,
    smoothed_f1,
)
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.parameters import with_parameters
from holdfast.schema import require_columns


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a score that is neither null nor NaN."""
    require_columns(scores, ["churn", "score"], "the scores")
    score = F.col("score")
    return scores.filter(
        F.col("churn").isin(0, 1) & score.isNotNull() & ~F.isnan(score)
    )


def class_counts() -> list[Column]:
    """Return aggregate expressions that count ``churners`` and ``others``."""
    churned = F.col("churn") == 1
    return [F.count_if(churned).alias("churners"), F.count_if(~churned).alias("others")]


def score_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``churners`` and ``others`` per distinct score, aliased as ``threshold``."""
    grouped = filter_labelled_scores(scores).groupBy(
        *by, F.col("score").alias("threshold")
    )
    return grouped.agg(*class_counts())


def threshold_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``score_counts`` with ``tp`` and ``fp`` at or above each score, and group totals."""
    sum_cols = {"tp": F.col("churners"), "fp": F.col("others")}
    return with_running_totals(
        score_counts(scores, by), by, [-F.col("threshold")], sum_cols
    )


def _predicted_positives() -> Column:
    return F.col("tp") + F.col("fp")


def _support() -> Column:
    return F.col("all_tp") + F.col("all_fp")


def _precision() -> Column:
    return safe_divide(F.col("tp"), _predicted_positives())


def _recall() -> Column:
    return safe_divide(F.col("tp"), F.col("all_tp"))


def average_precision() -> Column:
    """Return an aggregate that sums precision times recall increment, or 0 without churners.

    Tied scores form one step, and unlike MLlib's ``areaUnderPR`` there is no interpolation.
    """
    return safe_divide(F.sum(F.col("churners") * _precision()), F.sum("churners"))


def precision_recall_curve(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the precision-recall curve, with the F1 at every threshold."""
    return counts.select(
        *by,
        "threshold",
        "tp",
        "fp",
        _precision().alias("precision"),
        _recall().alias("recall"),
        smoothed_f1(_precision(), _recall()).alias("f1"),
    )


def roc_points(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ROC curve. A rate is null if its class is absent."""
    return counts.select(
        *by,
        "threshold",
        F.try_divide("tp", "all_tp").alias("tpr"),
        F.try_divide("fp", "all_fp").alias("fpr"),
    )


def ranking_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute average precision, its random baseline (the churn rate) and ROC AUC."""
    churners = F.sum("churners")
    others = F.sum("others")
    concordant_pairs = F.sum(F.col("others") * (F.col("tp") - F.col("churners") / 2))
    return counts.groupBy(*by).agg(
        (churners + others).alias("support"),
        safe_divide(churners, churners + others).alias("churn_share"),
        average_precision().alias("pr_auc"),
        F.try_divide(concordant_pairs, churners.cast("double") * others).alias(
            "roc_auc"
        ),
    )


def best_f1_summary(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the best-F1 threshold and its classification metrics. Ties go to the lowest one."""
    sort_key = F.struct(smoothed_f1(_precision(), _recall()), -F.col("threshold"))
    operating_point = F.struct(
        "threshold",
        "tp",
        "fp",
        (F.col("all_tp") - F.col("tp")).alias("fn"),
        (F.col("all_fp") - F.col("fp")).alias("tn"),
    )
    best = counts.groupBy(*by).agg(
        F.max(_support()).alias("support"),
        average_precision().alias("pr_auc"),
        F.max_by(operating_point, sort_key).alias("point"),
    )
    return _with_classification_metrics(
        best.select(*by, "support", "pr_auc", "point.*")
    )


def summary_at(counts: DataFrame, by: Sequence[str], threshold: float) -> DataFrame:
    """Return the same metrics as ``best_f1_summary`` at a fixed, business-defined threshold."""
    is_flagged = F.col("threshold") >= threshold
    confusion_cells = {
        "tp": ("churners", is_flagged),
        "fp": ("others", is_flagged),
        "fn": ("churners", ~is_flagged),
        "tn": ("others", ~is_flagged),
    }
    summary = counts.groupBy(*by).agg(
        F.max(_support()).alias("support"),
        average_precision().alias("pr_auc"),
        F.lit(float(threshold)).alias("threshold"),
        *[
            F.sum(F.col(count_col) * mask.cast("int")).alias(name)
            for name, (count_col, mask) in confusion_cells.items()
        ],
    )
    return _with_classification_metrics(summary)


def _with_classification_metrics(summary: DataFrame) -> DataFrame:
    accuracy = safe_divide(F.col("tp") + F.col("tn"), F.col("support"))
    return summary.select("*", *precision_recall_f1(), accuracy.alias("accuracy"))


def threshold_for_precision(
    counts: DataFrame, by: Sequence[str], target: float
) -> DataFrame:
    """Find the threshold with the best recall at the target precision. Ties go to the highest.

    If no threshold meets the target, the threshold is null and no customers are flagged.
    """
    operating_point = F.struct(
        "tp",
        "threshold",
        _predicted_positives().alias("flagged"),
        _precision().alias("precision"),
        _recall().alias("recall"),
    )
    best = counts.groupBy(*by).agg(
        F.max(F.when(_precision() >= target, operating_point)).alias("point")
    )
    return best.select(
        *by,
        "point.threshold",
        *[
            F.zeroifnull(f"point.{name}").alias(name)
            for name in ("flagged", "precision", "recall")
        ],
    )


def cumulative_gains(
    counts: DataFrame,
    by: Sequence[str],
    percents: Sequence[int] = tuple(range(10, 101, 10)),
) -> DataFrame:
    """Compute gains and lift from contacting the top N percent by score. Ties are not split."""
    higher_score_count = _predicted_positives() - F.col("churners") - F.col("others")

    def is_budget_cutoff(percent: Column) -> Column:
        budget = _support() * percent
        return (100 * higher_score_count < budget) & (
            budget <= 100 * _predicted_positives()
        )

    return counts.select(
        *by,
        F.explode(F.filter(F.lit(list(percents)), is_budget_cutoff)).alias(
            "budget_percent"
        ),
        "threshold",
        _predicted_positives().alias("contacted"),
        F.col("tp").alias("churners_reached"),
        _precision().alias("precision"),
        _recall().alias("recall"),
        safe_divide(_precision(), F.col("all_tp") / _support()).alias("lift"),
    )


def apply_thresholds(
    scores: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the group's ``threshold`` and the ``prediction`` to every row, null where unknown."""
    cleaned = scores.withColumn("score", nan_to_null(F.col("score")))
    with_threshold = with_parameters(cleaned, summary.select(*by, "threshold"), by)
    return with_threshold.withColumn("prediction", prediction(F.col("threshold")))


def confusion_at_thresholds(
    scores: DataFrame, by: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at each of the given thresholds."""
    return (
        filter_labelled_scores(scores)
        .withColumn("threshold", F.explode(F.lit(sorted(set(map(float, thresholds))))))
        .groupBy(*by, "threshold")
        .agg(*confusion_counts(F.col("threshold")))
        .select("*", *precision_recall_f1())
    )


def per_class_report(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class metrics, accuracy, and macro and weighted averages from confusion counts.

    A class that is neither present nor predicted is excluded from the report and the averages.
    """
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    metrics = ("precision", "recall", "f1")

    def build_entry(name: str, values: Sequence[Column], support: Column) -> Column:
        metric_cols = [value.alias(metric) for metric, value in zip(metrics, values)]
        return F.struct(
            F.lit(name).alias("entry"), *metric_cols, support.alias("support")
        )

    neg_metrics = precision_recall_f1("tn", "fn", "fp")
    pos_metrics = precision_recall_f1()
    has_negatives = tp < total
    has_positives = tn < total
    num_classes = has_negatives.cast("int") + has_positives.cast("int")
    macro_avg = [
        safe_divide(a + b, num_classes) for a, b in zip(neg_metrics, pos_metrics)
    ]
    weighted_avg = [
        safe_divide(a * (tn + fp) + b * (tp + fn), total)
        for a, b in zip(neg_metrics, pos_metrics)
    ]
    entries = F.array(
        F.when(has_negatives, build_entry("0", neg_metrics, tn + fp)),
        F.when(has_positives, build_entry("1", pos_metrics, tp + fn)),
        build_entry("accuracy", [safe_divide(tp + tn, total)] * len(metrics), total),
        build_entry("macro avg", macro_avg, total),
        build_entry("weighted avg", weighted_avg, total),
    )
    return summary.select(*by, F.inline(F.array_compact(entries)))
