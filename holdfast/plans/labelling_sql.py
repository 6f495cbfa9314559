"""DuckDB reference queries for independently validating the Spark churn labelling jobs."""

from holdfast.plans.evaluation_sql import AVERAGE_PRECISION_SUM, build_curve_query
from holdfast.plans.snapshots_sql import CUTOFF, LATEST_ORDER_DATE

_LAST_ORDERS = f"""
SELECT customer_id, max(order_date) AS last_order_date FROM market_orders
WHERE customer_id IS NOT NULL AND order_date <= {CUTOFF} GROUP BY customer_id
"""

LOOKAHEAD_ORDERS = f"""
SELECT customer_id, order_id, order_date, last_order_date
FROM market_orders JOIN ({_LAST_ORDERS}) USING (customer_id)
WHERE order_date > last_order_date AND order_date <= last_order_date + INTERVAL 60 DAY
"""

CHURN_LABELS = f"""
SELECT customer_id, last_order_date, last_order_date + INTERVAL 60 DAY AS horizon_end,
    (epoch_us({CUTOFF}) - epoch_us(last_order_date)) // 86400000000 AS recency_days,
    count(order_date) AS future_orders, (count(order_date) = 0)::INTEGER AS churn
FROM ({_LAST_ORDERS}) LEFT JOIN ({LOOKAHEAD_ORDERS}) USING (customer_id, last_order_date)
GROUP BY customer_id, last_order_date
"""

CLASS_DISTRIBUTION = f"""
SELECT churn, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM ({CHURN_LABELS}) GROUP BY churn
"""

CUTOFF_ANCHORED_LABELS = f"""
SELECT customer_id, next_order_date, (next_order_date IS NULL)::INTEGER AS churn_from_cutoff,
    churn AS churn_from_last_order
FROM ({CHURN_LABELS}) LEFT JOIN (
    SELECT customer_id, min(order_date) AS next_order_date FROM market_orders
    WHERE order_date > {CUTOFF} GROUP BY customer_id
) USING (customer_id)
"""

RECENCY_LEAKAGE_AUDIT = f"""
WITH ranked AS (
    SELECT anchor, population, recency_days AS score,
        if(anchor = 'cutoff', churn_from_cutoff, churn_from_last_order) AS churn
    FROM ({CHURN_LABELS}) JOIN ({CUTOFF_ANCHORED_LABELS}) USING (customer_id),
        unnest(['last_order', 'cutoff']) a(anchor), unnest(['all', 'active']) p(population)
    WHERE population = 'all' OR recency_days < 60
)
SELECT anchor, population, sum(churners + others)::BIGINT AS customers,
    sum(churners)::BIGINT AS churners,
    sum(if(threshold >= 60, churners + others, 0))::BIGINT AS lapsed,
    {AVERAGE_PRECISION_SUM} AS recency_ap
FROM ({build_curve_query("ranked", "anchor, population")}) GROUP BY anchor, population
"""

HORIZON_SENSITIVITY = f"""
WITH horizons AS (
    SELECT horizon_days, {LATEST_ORDER_DATE} - to_days(horizon_days) AS cutoff
    FROM unnest([30, 60, 90, 120]) h(horizon_days)
), last_orders AS (
    SELECT horizon_days, customer_id, max(order_date) AS last_order_date
    FROM horizons JOIN market_orders ON order_date <= cutoff
    WHERE customer_id IS NOT NULL GROUP BY horizon_days, customer_id
), outcomes AS (
    SELECT horizon_days, customer_id, bool_or(order_date > last_order_date) AS ordered_again,
        NOT bool_or(order_date > last_order_date
            AND order_date <= last_order_date + to_days(horizon_days)) AS churned
    FROM last_orders JOIN market_orders USING (customer_id) GROUP BY horizon_days, customer_id
)
SELECT horizon_days, cutoff, count(customer_id) AS customers, count(*) FILTER (churned) AS churners,
    coalesce(avg(churned::INTEGER), 0) AS churn_share,
    count(*) FILTER (churned AND ordered_again) AS returned
FROM horizons LEFT JOIN outcomes USING (horizon_days) GROUP BY horizon_days, cutoff
"""
