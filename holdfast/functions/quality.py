"""Classification metrics from the ``churn`` and ``score`` columns or from confusion counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numbers import safe_divide

# Added to the F1 denominator along a precision-recall curve, where both metrics can be 0.
F1_SMOOTHING = 1e-8


def prediction(threshold: float | Column) -> Column:
    """Return 1 if the score is at or above the threshold, 0 if below, or null if either is null."""
    return (F.col("score") >= threshold).cast("int")


def confusion_counts(threshold: float | Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates at the given threshold."""
    flagged = F.col("score") >= threshold
    churned = F.col("churn") == 1
    return [
        F.count_if(flagged & churned).alias("tp"),
        F.count_if(flagged & ~churned).alias("fp"),
        F.count_if(~flagged & churned).alias("fn"),
        F.count_if(~flagged & ~churned).alias("tn"),
    ]


def precision_recall_f1(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> list[Column]:
    """Compute ``precision``, ``recall`` and ``f1`` from count columns, using 0 if undefined."""
    tp_count = F.col(tp)
    fp_count = F.col(fp)
    fn_count = F.col(fn)
    return [
        safe_divide(tp_count, tp_count + fp_count).alias("precision"),
        safe_divide(tp_count, tp_count + fn_count).alias("recall"),
        safe_divide(2 * tp_count, 2 * tp_count + fp_count + fn_count).alias("f1"),
    ]


def smoothed_f1(precision: Column, recall: Column) -> Column:
    """Compute the smoothed F1 score used to compare thresholds."""
    return 2 * precision * recall / (precision + recall + F1_SMOOTHING)
