"""Recency, frequency and monetary (RFM) scoring."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import instant, whole_days
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.orders import select_customer_orders, filter_orders_as_of
from holdfast.operators.reshape import unpivot_columns
from holdfast.sources.workspace import materialize


def compute_rfm_scores(
    orders: DataFrame, cutoff: datetime | None, num_quantiles: int = 5
) -> DataFrame:
    """Compute 1-based RFM quantile scores from the fraction of customers ranked strictly lower.

    Tied values get the same score. Spend is summed in integer cents so that comparisons are exact.
    """
    history = filter_orders_as_of(
        select_customer_orders(orders, ["order_id", "total_amount"]), cutoff
    )
    amount_cents = F.round(F.col("total_amount") * 100).cast("bigint")
    customers = materialize(
        history.groupBy("customer_id").agg(
            whole_days(F.max("order_date"), instant(cutoff)).alias("recency_days"),
            F.count_distinct("order_id").alias("orders_count"),
            F.zeroifnull(F.sum(amount_cents)).alias("spend_cents"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders_count"),
        "m_score": F.col("spend_cents"),
    }
    scores = {name: F.lit(1) for name in metrics}
    for name, boundary in _compute_quantile_boundaries(
        customers.withColumns(metrics), list(metrics), num_quantiles
    ):
        scores[name] += (metrics[name] > boundary).cast("int")
    return customers.withColumns(scores)


def _compute_quantile_boundaries(
    customers: DataFrame, metric_cols: list[str], num_quantiles: int
) -> list[tuple[str, int]]:
    """Return ``num_quantiles - 1`` boundaries per metric. Each one exceeded adds 1 to the score."""
    counts = (
        unpivot_columns(customers, [], metric_cols, "bigint")
        .groupBy("feature", "value")
        .count()
    )
    cumulative_counts = with_running_totals(
        counts, ["feature"], [F.col("value")], {"seen": F.col("count")}
    )
    return (
        cumulative_counts.withColumn(
            "step", F.explode(F.lit(list(range(1, num_quantiles))))
        )
        .filter(num_quantiles * F.col("seen") >= F.col("step") * F.col("all_seen"))
        .groupBy("feature", "step")
        .agg(F.min("value"))
        .drop("step")
        .collect()
    )
