"""Order schema and definitions of the customer features derived from it."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

ORDER_TYPES = {
    "order_id": "string",
    "order_date": "timestamp_ntz",
    "customer_id": "string",
    "age": "double",
    "gender": "string",
    "city": "string",
    "product_category": "string",
    "unit_price": "double",
    "quantity": "bigint",
    "discount_amount": "double",
    "total_amount": "double",
    "payment_method": "string",
    "device_type": "string",
    "session_duration_minutes": "double",
    "pages_viewed": "bigint",
    "is_returning_customer": "boolean",
    "delivery_time_days": "double",
    "customer_rating": "double",
}
ORDER_COLUMNS = tuple(ORDER_TYPES)
ORDER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in ORDER_TYPES.items())
UPDATE_SCHEMA = f"update_id bigint, received_at timestamp_ntz, {ORDER_SCHEMA}"

# Maps each customer feature to its (aggregation, source column), in output order.
FEATURE_DEFINITIONS = {
    "orders_count": ("distinct", "order_id"),
    "total_spend": ("sum", "total_amount"),
    "avg_order_value": ("mean", "total_amount"),
    "total_quantity": ("sum", "quantity"),
    "avg_quantity": ("mean", "quantity"),
    "avg_discount": ("mean", "discount_amount"),
    "avg_session_duration": ("mean", "session_duration_minutes"),
    "avg_pages_viewed": ("mean", "pages_viewed"),
    "avg_delivery_time": ("mean", "delivery_time_days"),
    "avg_rating": ("mean", "customer_rating"),
    "avg_unit_price": ("mean", "unit_price"),
    "age": ("median", "age"),
    "gender": ("mode", "gender"),
    "city": ("mode", "city"),
    "preferred_category": ("mode", "product_category"),
    "preferred_payment": ("mode", "payment_method"),
    "preferred_device": ("mode", "device_type"),
    "is_returning": ("mode", "is_returning_customer"),
    "recency_days": ("recency", "order_date"),
}
FEATURES = tuple(FEATURE_DEFINITIONS)
CATEGORICAL_FEATURES = tuple(
    name for name in FEATURES if FEATURE_DEFINITIONS[name][0] == "mode"
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

# Customer attributes used to segment model evaluation metrics.
SEGMENT_DIMENSIONS = ("device_type", "city")


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``, ignoring case."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(f"Missing columns in {description}: {', '.join(missing_cols)}")
