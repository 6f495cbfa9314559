"""Replay tables as streams and write micro-batches with exactly-once semantics.

After a restart, Spark retries a batch with the same id and rows. Every job here keys its writes by
batch id, so retries are idempotent: they overwrite partial output or find it already complete.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.sources.tables import read_table
from holdfast.sources.versioned import VersionedTable
from holdfast.sources.workspace import fresh_folder, materialize

REPLAY_BATCHES = 3


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

    With a ``trigger_interval`` such as "5 minutes", the query keeps running. Otherwise it stops
    after processing all available data.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint_dir)


def start_upserts(
    changes: DataFrame,
    table: VersionedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation into the table after each batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Compute the batch even if it was already written, or its state would not be committed.
        table.upsert(batch_id, materialize(batch_df))

    return start(changes, upsert_batch, checkpoint_dir, trigger_interval)


def replay(df: DataFrame, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a static DataFrame as about ``batches`` micro-batches, in no particular order."""
    spark = df.sparkSession
    folder = fresh_folder(spark, "replay")
    hash_bucket = F.pmod(F.xxhash64(*df.columns), F.lit(batches))
    df.withColumn("delivery", hash_bucket).write.partitionBy("delivery").parquet(folder)
    if df.isEmpty():
        df.write.parquet(f"{folder}/delivery=0")
    staged_df = spark.read.schema(df.schema).parquet(folder)
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    return reader.option(
        "maxFilesPerTrigger", files_per_batch(staged_df, batches)
    ).parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an input table as a stream, skipping the copy for a flat folder with enough files."""
    df = read_table(spark, data_dir, name)
    parent_folders = [path.split("/")[-2] for path in df.inputFiles()]
    if len(parent_folders) < batches or set(parent_folders) != {f"{name}.parquet"}:
        return replay(df, batches)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch(df, batches))
    return reader.schema(df.schema).parquet(f"{data_dir}/{name}.parquet")


def files_per_batch(df: DataFrame, batches: int = REPLAY_BATCHES) -> int:
    """Return the files per trigger needed to read all input files in ``batches`` micro-batches."""
    return max(math.ceil(len(df.inputFiles()) / batches), 1)
