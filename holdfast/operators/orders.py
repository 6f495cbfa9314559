"""Order filtering and the cutoff that separates feature data from outcome data."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from holdfast.defaults import HORIZON_DAYS
from holdfast.functions.times import day_interval, instant
from holdfast.schema import ORDER_TYPES, require_columns


def order_time() -> Column:
    """Cast ``order_date`` to a timestamp without time zone; dates are cast to midnight."""
    return F.col("order_date").cast("timestamp_ntz")


def latest_order_date(orders: DataFrame) -> datetime | None:
    """Return the latest order date (the reference date), including orders with no customer ID."""
    require_columns(orders, ["order_date"], "the orders")
    return orders.agg(F.max(order_time())).first()[0]


def latest_cutoff(
    orders: DataFrame, horizon_days: int = HORIZON_DAYS
) -> datetime | None:
    """Return the latest cutoff that is followed by a full horizon of order data.

    The result is a Python value so that filters on it can be pushed down to the Parquet scan.
    """
    if horizon_days <= 0:
        raise ValueError(f"The horizon must be at least one day, not {horizon_days}")
    reference_date = latest_order_date(orders)
    return reference_date and reference_date - timedelta(days=horizon_days)


def filter_orders_as_of(orders: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the orders placed at or before the cutoff, with their columns unchanged."""
    return orders.filter(order_time() <= instant(cutoff))


def select_customer_orders(orders: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Select ``customer_id``, ``order_date`` and ``columns`` from orders with a customer and date.

    Numeric columns are cast to double with NaN replaced by null. Integer counts keep their type.
    """
    selected_cols = list(dict.fromkeys(["customer_id", "order_date", *columns]))
    require_columns(orders, selected_cols, "the orders")
    valid_orders = orders.selectExpr(*selected_cols).filter(
        "customer_id IS NOT NULL AND order_date IS NOT NULL"
    )
    return valid_orders.selectExpr(
        *[
            f"{_cast_to_declared_type(field)} AS {field.name}"
            for field in valid_orders.schema
        ]
    )


def _cast_to_declared_type(field: StructField) -> str:
    declared_type = ORDER_TYPES[field.name]
    is_count = declared_type == "bigint" and isinstance(field.dataType, IntegralType)
    if declared_type in ("double", "bigint") and not is_count:
        return f"nanvl(double({field.name}), NULL)"
    return (
        f"CAST({field.name} AS {declared_type})"
        if declared_type == "timestamp_ntz"
        else field.name
    )


def summarize_order_coverage(
    orders: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return one row counting the orders and customers that a snapshot includes and excludes."""
    reference_date = instant(latest_order_date(orders))
    cutoff = reference_date - day_interval(horizon_days)
    order_counts = orders.groupBy("customer_id").agg(
        F.count_if(order_time().isNull()).alias("undated"),
        F.count_if(order_time() <= cutoff).alias("history"),
        F.count_if(order_time() > cutoff).alias("later"),
    )
    history_count = F.col("history")
    later_count = F.col("later")
    has_customer_id = F.col("customer_id").isNotNull()
    return order_counts.agg(
        reference_date.alias("reference_date"),
        cutoff.alias("cutoff"),
        F.zeroifnull(F.sum("undated")).alias("undated_rows"),
        F.zeroifnull(
            F.sum(F.when(~has_customer_id, history_count + later_count))
        ).alias("keyless_rows"),
        F.zeroifnull(F.sum(F.when(has_customer_id, history_count))).alias(
            "history_rows"
        ),
        F.zeroifnull(F.sum(F.when(has_customer_id, later_count))).alias("later_rows"),
        F.count_if(has_customer_id & (history_count > 0)).alias("history_customers"),
        F.count_if(has_customer_id & (history_count == 0) & (later_count > 0)).alias(
            "late_customers"
        ),
    )
