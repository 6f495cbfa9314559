"""DuckDB reference queries for independently validating the streaming jobs' final results."""

from holdfast.plans.behaviour_sql import build_order_gaps_query
from holdfast.plans.evaluation_sql import CONFUSION_COUNTS, PRECISION_RECALL_F1
from holdfast.plans.fairness_sql import SEGMENTED_SCORES
from holdfast.plans.scoring_sql import build_scoring_ctes
from holdfast.plans.snapshots_sql import CURRENT_CUSTOMERS, LATEST_ORDER_DATE

_ZERO_RECENCY_CUSTOMERS = (
    f"SELECT * REPLACE (0 AS recency_days) FROM ({CURRENT_CUSTOMERS})"
)

LATEST_ORDERS = """
SELECT DISTINCT ON (order_id) * FROM order_updates WHERE order_id IS NOT NULL
ORDER BY received_at DESC, update_id DESC
"""

LIVE_FEATURES = f"""
SELECT customer_id, orders_count, total_spend, avg_order_value, avg_rating, preferred_device,
    last_order_date
FROM ({CURRENT_CUSTOMERS})
"""

LIVE_SCORES = f"""{build_scoring_ctes(_ZERO_RECENCY_CUSTOMERS)}
SELECT customer_id, last_order_date AS scored_as_of, score, (score >= 0.35)::INTEGER AS prediction
FROM scored
"""

CHURN_ALERTS = f"""
SELECT customer_id, order_date AS last_order_date, order_date + INTERVAL 60 DAY AS churned_at,
    next_date AS returned_at
FROM {build_order_gaps_query("customer_id")}
WHERE churned_at <= {LATEST_ORDER_DATE} AND (next_date IS NULL OR next_date > churned_at)
"""

SEGMENT_METRICS = f"""
SELECT * EXCLUDE (tn), {PRECISION_RECALL_F1} FROM (
    SELECT model_name, dimension, segment, count(*) AS support, {CONFUSION_COUNTS}
    FROM (SELECT *, 0.35::DOUBLE AS threshold FROM {SEGMENTED_SCORES})
    GROUP BY model_name, dimension, segment HAVING count(*) >= 10
)
"""
