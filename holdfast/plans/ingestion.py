"""Jobs that ingest orders from CSV exports and the update feed."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.inputs import market_orders
from holdfast.sources.line_archive import archived_data_lines, restore_files
from holdfast.sources.order_csv import (
    parse_and_validate_lines,
    load_orders,
    rejected_lines,
)
from holdfast.sources.order_store import OrderStore
from holdfast.sources.tables import read_table, write_table
from holdfast.sources.workspace import fresh_folder, result_folder


def load_order_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Restore the archived CSV files and load them into typed order and quarantine tables."""
    archive = read_table(spark, data_dir, "order_csv_lines")
    csv_dir = restore_files(archive, fresh_folder(spark, "exports"))
    return load_orders(spark, csv_dir, output or result_folder(spark, "loaded"))


def quarantine_order_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine and return the archived CSV lines that fail validation, with the reason."""
    output = output or result_folder(spark, "validated")
    lines = archived_data_lines(read_table(spark, data_dir, "order_csv_lines"))
    return write_table(
        rejected_lines(parse_and_validate_lines(lines)), f"{output}/quarantine"
    )


def upsert_order_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Create the order store from the export, upsert the update feed and return the result."""
    store = OrderStore(spark, output or result_folder(spark, "order-store"))
    store.create(market_orders(spark, data_dir))
    store.merge(read_table(spark, data_dir, "order_updates"))
    return store.read().drop("received_at", "merged_in")
