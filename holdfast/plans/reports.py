"""Write model evaluation reports for scored holdout customers."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.curves import (
    best_f1_summary,
    per_class_report,
    precision_recall_curve,
    summary_at,
    threshold_counts,
)
from holdfast.operators.segments import (
    select_top_bottom_segments,
    compute_segment_metrics,
    compute_segment_support,
)
from holdfast.schema import SEGMENT_DIMENSIONS
from holdfast.session import run_concurrently
from holdfast.sources.tables import write_csv, write_table
from holdfast.sources.workspace import materialize


def write_quality_reports(
    scores: DataFrame,
    group_cols: Sequence[str],
    output_dir: str,
    threshold: float | None = None,
) -> DataFrame:
    """Overwrite all reports in ``output_dir``, writing the summary last and returning it as saved.

    Predictions are evaluated at ``threshold``, which defaults to each group's best-F1 threshold.
    """
    counts = materialize(threshold_counts(scores, group_cols))
    summary_fn = (
        best_f1_summary
        if threshold is None
        else partial(summary_at, threshold=threshold)
    )
    summary = materialize(summary_fn(counts, group_cols))
    segment_metrics = materialize(compute_segment_metrics(scores, summary, group_cols))
    reports = {
        "pr_curve": precision_recall_curve(counts, group_cols),
        "classification_report": per_class_report(summary, group_cols),
        "top_bottom_cities": select_top_bottom_segments(
            segment_metrics.filter(F.col("dimension") == "city")
        ),
        **segment_reports(scores, segment_metrics, group_cols),
    }
    write_reports(reports, output_dir)
    write_csv(summary, f"{output_dir}/summary_csv")
    return write_table(summary, f"{output_dir}/summary")


def segment_reports(
    scores: DataFrame, segment_metrics: DataFrame, group_cols: Sequence[str]
) -> dict[str, DataFrame]:
    """Build one report per dimension, plus one listing segments skipped for low support."""
    reports = {
        f"{dimension}_report": segment_metrics.filter(
            F.col("dimension") == dimension
        ).drop("segments")
        for dimension in SEGMENT_DIMENSIONS
    }
    skipped = (
        compute_segment_support(scores, group_cols)
        .filter(~F.col("reported"))
        .drop("reported")
    )
    return {**reports, "skipped_segments": skipped}


def write_reports(reports: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write the reports concurrently, each as a table at ``<output_dir>/<name>``."""
    jobs = [
        partial(write_table, report, f"{output_dir}/{name}")
        for name, report in reports.items()
    ]
    run_concurrently(next(iter(reports.values())).sparkSession, jobs)
