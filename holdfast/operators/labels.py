"""Churn labels and diagnostics for the churn definition.

A label needs only two dates per customer: the last order at or before the cutoff and the first
order after it. Both are simple aggregates, so labelling needs no joins and is robust to key skew.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.defaults import HORIZON_DAYS
from holdfast.functions.numbers import safe_divide
from holdfast.functions.times import day_interval, instant, whole_days
from holdfast.operators.curves import average_precision, threshold_counts
from holdfast.operators.orders import select_customer_orders, latest_order_date
from holdfast.operators.skew import lookup_join
from holdfast.sources.workspace import materialize

# Maps each anchor to the timestamp column that marks the start of the horizon.
ANCHORS = {"last_order": "last_order_date", "cutoff": "cutoff"}


def churn_label(
    horizon_days: int | Column = HORIZON_DAYS, anchor: str = "last_order"
) -> Column:
    """Return 0 if ``next_order_date`` is within the horizon (end inclusive), otherwise 1."""
    if anchor not in ANCHORS:
        raise ValueError(
            f"The anchor must be one of {', '.join(ANCHORS)}, not {anchor!r}"
        )
    is_retained = F.col("next_order_date") <= F.col(ANCHORS[anchor]) + day_interval(
        horizon_days
    )
    return F.when(is_retained, 0).otherwise(1)


def recency_days() -> Column:
    """Return the number of full days from ``last_order_date`` to ``cutoff``."""
    return whole_days(F.col("last_order_date"), F.col("cutoff"))


def label_customers(
    orders: DataFrame, cutoff: datetime | None, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return last and next order dates, recency and ``churn`` per customer known at the cutoff."""
    return (
        select_customer_orders(orders)
        .groupBy("customer_id")
        .agg(*_last_and_next_order_dates(instant(cutoff)))
        .filter(F.col("last_order_date").isNotNull())
        .withColumn("cutoff", instant(cutoff))
        .withColumns(
            {"recency_days": recency_days(), "churn": churn_label(horizon_days)}
        )
    )


def _last_and_next_order_dates(cutoff: Column) -> list[Column]:
    order_date = F.col("order_date")
    return [
        F.max(F.when(order_date <= cutoff, order_date)).alias("last_order_date"),
        F.min(F.when(order_date > cutoff, order_date)).alias("next_order_date"),
    ]


def get_retaining_orders(
    orders: DataFrame,
    labels: DataFrame,
    cutoff: datetime | None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return post-cutoff orders within one horizon of the customer's last order as of the cutoff."""
    post_cutoff_orders = select_customer_orders(orders, ["order_id"]).filter(
        F.col("order_date") > instant(cutoff)
    )
    retained_customers = labels.filter(F.col("churn") == 0).select(
        "customer_id", "last_order_date"
    )
    return (
        lookup_join(post_cutoff_orders, retained_customers, ["customer_id"])
        .filter(
            F.col("order_date") <= F.col("last_order_date") + day_interval(horizon_days)
        )
        .select("customer_id", "order_id", "order_date", "last_order_date")
    )


def explain_labels(
    orders: DataFrame, cutoff: datetime | None, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each label with its horizon's start, end and order count."""
    labels = materialize(label_customers(orders, cutoff, horizon_days))
    order_counts = (
        get_retaining_orders(orders, labels, cutoff, horizon_days)
        .groupBy("customer_id")
        .count()
    )
    return labels.join(order_counts, "customer_id", "left").select(
        "customer_id",
        "last_order_date",
        (F.col("last_order_date") + day_interval(horizon_days)).alias("horizon_end"),
        "recency_days",
        F.zeroifnull("count").alias("future_orders"),
        "churn",
    )


def count_by_class(customers: DataFrame) -> dict[int, int]:
    """Return the customer count for each label present in the data."""
    return dict(customers.groupBy("churn").count().collect())


def class_shares(customers: DataFrame) -> DataFrame:
    """Return the count and share of customers for each label present in the data."""
    totals = customers.agg(
        F.count("*").alias("total"), F.sum("churn").alias("churners")
    )
    retained_count = F.col("total") - F.col("churners")
    return (
        totals.select(
            "total",
            F.posexplode(F.array(retained_count, "churners")).alias(
                "churn", "customers"
            ),
        )
        .filter(F.col("customers") > 0)
        .select(
            "churn",
            "customers",
            safe_divide(F.col("customers"), F.col("total")).alias("share"),
        )
    )


def audit_recency(labels: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Evaluate a recency-only baseline per anchor, for all customers and for active customers.

    When the horizon starts at the last order, a customer inactive for a full horizon at the cutoff
    has churned by definition. This target leakage accounts for part of any model's performance.
    """
    anchor_labels = [
        F.struct(
            F.lit(anchor).alias("anchor"),
            churn_label(horizon_days, anchor).alias("churn"),
        )
        for anchor in ANCHORS
    ]
    is_active = F.col("recency_days") < horizon_days
    populations = F.when(is_active, F.lit(["all", "active"])).otherwise(F.lit(["all"]))
    scored_df = labels.select("recency_days", F.inline(F.array(*anchor_labels))).select(
        "anchor",
        F.explode(populations).alias("population"),
        "churn",
        F.col("recency_days").alias("score"),
    )
    customer_count = F.col("churners") + F.col("others")
    lapsed_count = F.when(F.col("threshold") >= horizon_days, customer_count).otherwise(
        0
    )
    group_keys = ["anchor", "population"]
    return (
        threshold_counts(scored_df, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum(customer_count).alias("customers"),
            F.sum("churners").alias("churners"),
            F.sum(lapsed_count).alias("lapsed"),
            average_precision().alias("recency_ap"),
        )
    )


def compare_horizons(
    orders: DataFrame, horizons: Sequence[int] = (30, 60, 90, 120)
) -> DataFrame:
    """Return each horizon's churn rate and the number of churners who later ordered again."""
    reference_date = instant(latest_order_date(orders))
    cutoffs = {horizon: reference_date - day_interval(horizon) for horizon in horizons}
    customer_dates = (
        select_customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            *[
                F.struct(*_last_and_next_order_dates(cutoffs[h])).alias(f"around_{h}")
                for h in cutoffs
            ]
        )
    )

    def summarize_horizon(horizon: int) -> Column:
        order_dates = F.col(f"around_{horizon}")
        last_date = order_dates["last_order_date"]
        next_date = order_dates["next_order_date"]
        customer_count = F.count(last_date)
        churner_count = customer_count - F.count_if(
            next_date <= last_date + day_interval(horizon)
        )
        return F.struct(
            F.lit(horizon).alias("horizon_days"),
            cutoffs[horizon].alias("cutoff"),
            customer_count.alias("customers"),
            churner_count.alias("churners"),
            safe_divide(churner_count, customer_count).alias("churn_share"),
            F.count_if(next_date > last_date + day_interval(horizon)).alias("returned"),
        )

    summaries = customer_dates.agg(
        F.array(*map(summarize_horizon, cutoffs)).alias("summaries")
    )
    return summaries.select(F.inline("summaries"))
