"""Streaming ingestion of order CSV files and order updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators.updates import keyless_updates, newest_versions
from holdfast.schema import ORDER_SCHEMA
from holdfast.sources.line_archive import restore_files
from holdfast.sources.order_csv import scan_lines, write_orders_and_quarantine
from holdfast.sources.tables import glob_paths, read_table, write_table
from holdfast.sources.versioned import VersionedTable
from holdfast.sources.workspace import fresh_folder, result_folder
from holdfast.streaming.batches import files_per_batch, replay, start, start_upserts

# By default Spark skips files over a week older than the latest one, as backfill files often are.
_MAX_FILE_AGE = "365000d"


def start_csv_ingest(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    max_files: int = 1000,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the lines of files that land in the folder to ``orders`` or ``quarantine``."""

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        partition = f"batch={batch_id}"
        write_orders_and_quarantine(
            lines, f"{output}/orders/{partition}", f"{output}/quarantine/{partition}"
        )

    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge=_MAX_FILE_AGE
    )
    return start(
        scan_lines(reader, csv_folder),
        write_batch,
        f"{output}/checkpoint",
        trigger_interval,
    )


def ingested_files(spark: SparkSession, output: str) -> DataFrame:
    """Compute per-file ingestion statistics from the orders and quarantine tables."""

    def read_output(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(*glob_paths(spark, output, name))

    orders = read_output("orders", f"file_name string, {ORDER_SCHEMA}")
    rejected = read_output("quarantine", "file_name string, reason string")
    return (
        orders.unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.count("reason").alias("rejected"),
            F.count_distinct("customer_id").alias("customers"),
            F.zeroifnull(F.sum("total_amount")).alias("total_amount"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def stream_order_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV files as a stream and return per-file statistics."""
    archive = read_table(spark, data_dir, "order_csv_lines")
    csv_folder = restore_files(archive, fresh_folder(spark, "exports"))
    output = result_folder(spark, "ingested")
    max_files = files_per_batch(scan_lines(spark.read, csv_folder))
    start_csv_ingest(spark, csv_folder, output, max_files).awaitTermination()
    return ingested_files(spark, output)


def latest_orders_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of ``start_order_upserts``."""
    return VersionedTable(spark, f"{output}/orders", ["order_id"])


def start_order_upserts(
    updates: DataFrame, output: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert the latest version of each order and quarantine updates without an order id.

    There is no watermark: each order's latest version stays in state, so late updates are always
    processed.
    """
    table = latest_orders_table(updates.sparkSession, output)

    def quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df, f"{output}/quarantine/batch={batch_id}")

    return [
        start_upserts(
            newest_versions(updates),
            table,
            f"{output}/checkpoint/orders",
            trigger_interval,
        ),
        start(
            keyless_updates(updates),
            quarantine_batch,
            f"{output}/checkpoint/quarantine",
            trigger_interval,
        ),
    ]


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the update feed as a stream and return the latest version of each order."""
    output = result_folder(spark, "newest-orders")
    for query in start_order_upserts(
        replay(read_table(spark, data_dir, "order_updates")), output
    ):
        query.awaitTermination()
    return latest_orders_table(spark, output).read()
