"""Model performance metrics per segment, updated as labelled scores arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.defaults import RISK_THRESHOLD
from holdfast.operators.segments import compute_segment_confusion
from holdfast.plans.inputs import holdout_scores
from holdfast.sources.versioned import VersionedTable
from holdfast.sources.workspace import result_folder
from holdfast.streaming.batches import replay, start_upserts


def segment_metrics_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of ``start_segment_monitor``."""
    return VersionedTable(
        spark, f"{output}/report", ["model_name", "dimension", "segment"]
    )


def start_segment_monitor(
    scores: DataFrame,
    output: str,
    threshold: float = RISK_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each model's metrics per device and city, for segments that reach minimum support."""
    metrics = compute_segment_confusion(scores, ["model_name"], threshold)
    table = segment_metrics_table(scores.sparkSession, output)
    return start_upserts(metrics, table, f"{output}/checkpoint", trigger_interval)


def stream_segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the holdout scores as a stream and return the per-segment metrics."""
    output = result_folder(spark, "segment-monitor")
    start_segment_monitor(
        replay(holdout_scores(spark, data_dir)), output
    ).awaitTermination()
    return segment_metrics_table(spark, output).read()
