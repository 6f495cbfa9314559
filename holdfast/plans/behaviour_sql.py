"""DuckDB reference queries that independently validate the Spark purchase behaviour reports."""

from holdfast.plans.snapshots_sql import (
    CUSTOMER_SNAPSHOT,
    CUTOFF,
    LATEST_ORDER_DATE,
    nan_to_null,
)
from holdfast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, ORDER_TYPES


def build_order_gaps_query(keys: str, condition: str = "true") -> str:
    """Build a subquery of distinct order times per key, with the next time and ``gap`` in days."""
    return f"""(
        SELECT *, lead(order_date) OVER (PARTITION BY {keys} ORDER BY order_date) AS next_date,
            (epoch_us(next_date) - epoch_us(order_date)) / 86400e6 AS gap
        FROM (
            SELECT DISTINCT {keys}, order_date FROM market_orders
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND {condition}
        )
    )"""


ORDER_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count(v) AS missing_rows,
        coalesce(avg((v IS NULL)::INTEGER), 0) AS missing_share,
        count(DISTINCT v) AS distinct_values
    FROM (SELECT {nan_to_null(name) if data_type == "double" else name} AS v FROM market_orders)
    """ for name, data_type in ORDER_TYPES.items())

CUSTOMER_ORDER_GAPS = f"""
SELECT customer_id, count(gap) AS gaps, avg(gap) AS avg_gap_days, median(gap) AS median_gap_days,
    max(gap) AS max_gap_days, arg_max(gap, next_date) AS last_gap_days
FROM {build_order_gaps_query("customer_id", f"order_date <= {CUTOFF}")} GROUP BY customer_id
"""

CATEGORY_REPURCHASE_GAPS = f"""
SELECT product_category, count(*) AS gaps, count(DISTINCT customer_id) AS customers,
    quantile_cont(gap, 0.5) AS median_days, quantile_cont(gap, 0.9) AS p90_days,
    avg((gap <= 60)::INTEGER) AS share_within_60
FROM {build_order_gaps_query("customer_id, product_category", "product_category IS NOT NULL")}
WHERE gap IS NOT NULL GROUP BY product_category
"""

REPURCHASE_SURVIVAL_CURVE = f"""
SELECT *, product(1 - repurchases / at_risk) OVER (ORDER BY wait_days) AS survival FROM (
    SELECT wait_days, (sum(count(*)) OVER (ORDER BY wait_days DESC))::BIGINT AS at_risk,
        count(next_date) AS repurchases, count(*) - count(next_date) AS censored
    FROM (
        SELECT next_date,
            (epoch_us(coalesce(next_date, {LATEST_ORDER_DATE})) - epoch_us(order_date))
                // 86400000000 AS wait_days
        FROM {build_order_gaps_query("customer_id")}
    ) GROUP BY wait_days
)
"""

COHORT_RETENTION = """
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS size FROM (
        SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort
        FROM market_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
)
SELECT cohort, date_diff('month', cohort, order_date::DATE)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / size AS retention
FROM cohorts JOIN market_orders USING (customer_id)
WHERE order_date IS NOT NULL GROUP BY cohort, months_since, size
"""

RFM_SCORES = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id,
        (epoch_us({CUTOFF}) - epoch_us(max(order_date))) // 86400000000 AS recency_days,
        count(DISTINCT order_id) AS orders_count,
        coalesce(sum(round({nan_to_null("total_amount")} * 100)::BIGINT), 0)::BIGINT AS spend_cents
    FROM market_orders WHERE customer_id IS NOT NULL AND order_date <= {CUTOFF}
    GROUP BY customer_id
)
"""

CHURN_BY_SEGMENT = f"WITH snapshot AS MATERIALIZED ({CUSTOMER_SNAPSHOT})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, {name}::VARCHAR AS segment, count(*) AS customers,
        sum(churn)::BIGINT AS churners, avg(churn) AS churn_share,
        avg(recency_days) AS mean_recency_days, avg(avg_pages_viewed) AS mean_pages_viewed,
        avg(avg_session_duration) AS mean_session_duration
    FROM snapshot WHERE {name} IS NOT NULL GROUP BY {name}
    """ for name in CATEGORICAL_FEATURES
)

CHURN_CORRELATIONS = f"WITH snapshot AS MATERIALIZED ({CUSTOMER_SNAPSHOT})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count({name}) AS customers,
        avg({name}) FILTER (churn = 1) AS mean_churned,
        avg({name}) FILTER (churn = 0) AS mean_retained,
        {nan_to_null(f"corr({name}, churn)")} AS correlation
    FROM snapshot
    """ for name in NUMERIC_FEATURES
)
