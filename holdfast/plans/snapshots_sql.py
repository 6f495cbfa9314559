"""DuckDB reference queries for independently validating the Spark customer snapshot jobs."""

from holdfast.schema import FEATURES

LATEST_ORDER_DATE = "(SELECT max(order_date) FROM market_orders)"
CUTOFF = f"({LATEST_ORDER_DATE} - INTERVAL 60 DAY)"

_FEATURE_LIST = ", ".join(FEATURES)


def nan_to_null(expr: str) -> str:
    """Return a SQL expression that replaces NaN in ``expr`` with NULL."""
    return f"if(isnan({expr}), NULL, {expr})"


def _build_mode_query(column: str) -> str:
    return f"""(
        SELECT cutoff, customer_id, {column} AS value FROM history
        WHERE {column} IS NOT NULL GROUP BY cutoff, customer_id, {column}
        QUALIFY row_number() OVER (
            PARTITION BY cutoff, customer_id ORDER BY count(*) DESC, {column}) = 1
    )"""


def build_snapshot_query(
    cutoffs_query: str, orders_table: str = "market_orders"
) -> str:
    """Build a query for each customer's features, last order date and label at each cutoff.

    ``cutoffs_query`` must return a ``cutoff`` column.
    """
    return f"""
    WITH history AS (
        SELECT cutoff, o.* FROM ({cutoffs_query}) JOIN {orders_table} o ON order_date <= cutoff
        WHERE customer_id IS NOT NULL
    ), totals AS (
        SELECT cutoff, customer_id,
            count(DISTINCT order_id) AS orders_count,
            coalesce(sum({nan_to_null("total_amount")}), 0) AS total_spend,
            avg({nan_to_null("total_amount")}) AS avg_order_value,
            coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
            avg(quantity) AS avg_quantity,
            avg({nan_to_null("discount_amount")}) AS avg_discount,
            avg({nan_to_null("session_duration_minutes")}) AS avg_session_duration,
            avg(pages_viewed) AS avg_pages_viewed,
            avg({nan_to_null("delivery_time_days")}) AS avg_delivery_time,
            avg({nan_to_null("customer_rating")}) AS avg_rating,
            avg({nan_to_null("unit_price")}) AS avg_unit_price,
            median({nan_to_null("age")}) AS age,
            max(order_date) AS last_order_date
        FROM history GROUP BY cutoff, customer_id
    )
    SELECT t.*, g.value AS gender, c.value AS city, k.value AS preferred_category,
        p.value AS preferred_payment, d.value AS preferred_device, r.value AS is_returning,
        (epoch_us(cutoff) - epoch_us(last_order_date)) // 86400000000 AS recency_days,
        (NOT EXISTS (
            SELECT 1 FROM {orders_table} o WHERE o.customer_id = t.customer_id
            AND o.order_date > t.last_order_date
            AND o.order_date <= t.last_order_date + INTERVAL 60 DAY
        ))::INTEGER AS churn
    FROM totals t
    LEFT JOIN {_build_mode_query("gender")} g USING (cutoff, customer_id)
    LEFT JOIN {_build_mode_query("city")} c USING (cutoff, customer_id)
    LEFT JOIN {_build_mode_query("product_category")} k USING (cutoff, customer_id)
    LEFT JOIN {_build_mode_query("payment_method")} p USING (cutoff, customer_id)
    LEFT JOIN {_build_mode_query("device_type")} d USING (cutoff, customer_id)
    LEFT JOIN {_build_mode_query("is_returning_customer")} r USING (cutoff, customer_id)
    """


CURRENT_CUSTOMERS = build_snapshot_query(f"SELECT {LATEST_ORDER_DATE} AS cutoff")

CURRENT_CUSTOMER_FEATURES = (
    f"SELECT customer_id, {_FEATURE_LIST} FROM ({CURRENT_CUSTOMERS})"
)

CUSTOMER_SNAPSHOT = f"""
SELECT customer_id, {_FEATURE_LIST}, churn FROM ({build_snapshot_query(f"SELECT {CUTOFF} AS cutoff")})
"""

CUSTOMER_ORDER_STATS = f"""
SELECT customer_id, orders_count, total_spend, avg_order_value, total_quantity, avg_quantity,
    avg_discount, avg_session_duration, avg_pages_viewed, avg_delivery_time, avg_rating,
    avg_unit_price
FROM ({CUSTOMER_SNAPSHOT})
"""

CUSTOMER_PROFILE = f"""
SELECT customer_id, age, gender, city, preferred_category, preferred_payment, preferred_device,
    is_returning
FROM ({CUSTOMER_SNAPSHOT})
"""

PERIODIC_SNAPSHOTS = f"""
SELECT cutoff, customer_id, {_FEATURE_LIST},
    CASE WHEN cutoff + INTERVAL 60 DAY <= {LATEST_ORDER_DATE} THEN churn END AS churn
FROM ({build_snapshot_query("SELECT cutoff FROM snapshot_cutoffs")})
WHERE last_order_date > cutoff - INTERVAL 60 DAY
"""

HISTORY_ORDERS = f"SELECT * FROM market_orders WHERE order_date <= {CUTOFF}"

OBSERVATION_WINDOW = f"""
WITH sided AS (SELECT customer_id, order_date <= {CUTOFF} AS known FROM market_orders)
SELECT {LATEST_ORDER_DATE} AS reference_date, {CUTOFF} AS cutoff,
    count(*) FILTER (known IS NULL) AS undated_rows,
    count(known) FILTER (customer_id IS NULL) AS keyless_rows,
    count(customer_id) FILTER (known) AS history_rows,
    count(customer_id) FILTER (NOT known) AS later_rows,
    count(DISTINCT customer_id) FILTER (known) AS history_customers,
    count(DISTINCT customer_id) FILTER (known IS NOT NULL) - history_customers AS late_customers
FROM sided
"""
