"""Helpers for building small test DataFrames from Python values."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.schema import ORDER_SCHEMA, UPDATE_SCHEMA

NAN = float("nan")
MODEL_SCHEMA = (
    "feature string, category string, "
    "fill_value double, center double, spread double, weight double"
)
SYNTHETIC_FEATURES = ("recency_days", "age", "total_spend", "city")


def parse_timestamp(timestamp: str | None) -> datetime | None:
    return timestamp and datetime.fromisoformat(timestamp)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_order(
    order_id: str | None, customer_id: str | None, placed_at: str | None, **values
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": parse_timestamp(placed_at),
        **values,
    }


def make_update(update_id: int, received_at: str, order: dict) -> dict:
    return {
        "update_id": update_id,
        "received_at": parse_timestamp(received_at),
        **order,
    }


def make_orders_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, ORDER_SCHEMA, rows)


def make_updates_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, UPDATE_SCHEMA, rows)


def make_customers_df(spark: SparkSession, count: int) -> DataFrame:
    """Generate synthetic customers in two folds, with churn driven mostly by recency."""
    return spark.range(count).selectExpr(
        "string(id) AS customer_id",
        "pmod(xxhash64(id, 1), 100) AS recency_days",
        "nullif(pmod(xxhash64(id, 2), 50), 0) + 18D AS age",
        "pmod(xxhash64(id, 3), 9999) / 10 AS total_spend",
        "'town ' || pmod(xxhash64(id, 4), 4) AS city",
        "int(recency_days + if(city = 'town 1', 15, 0) + pmod(xxhash64(id, 5), 60) > 90) AS churn",
        "int(id % 2) AS fold",
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
