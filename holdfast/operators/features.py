"""Point-in-time customer features.

Most customers have few orders. Their orders are shuffled once and sorted, and running window
aggregates compute the features for any number of cutoffs. This puts all of a customer's orders in
one task, so skewed keys, such as a shared guest checkout account, get the same features from
distributed aggregations instead.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.defaults import HORIZON_DAYS
from holdfast.functions.sql_text import sql_array, with_expressions
from holdfast.functions.times import day_interval, instant
from holdfast.operators.labels import churn_label, recency_days
from holdfast.operators.ordering import exact_quantiles
from holdfast.operators.orders import (
    select_customer_orders,
    latest_cutoff,
    latest_order_date,
)
from holdfast.operators.reshape import most_frequent
from holdfast.operators.skew import route_by_key_size
from holdfast.schema import (
    FEATURE_DEFINITIONS,
    FEATURES,
    ORDER_COLUMNS,
    require_columns,
)
from holdfast.sources.workspace import materialize

_KEYS = ["customer_id", "cutoff"]

_AGGREGATES = {
    "distinct": "count({column}) {over}",
    "sum": "coalesce(sum({column}) {over}, 0)",
    "mean": "avg({column}) {over}",
    "median": "percentile({column}, 0.5) {over}",
    "mode": "mode({column}, true) {over}",
}
_AGGREGATES_FROM_TOTALS = {
    "sum": "coalesce(sum(sum_{column}), 0)",
    "mean": "try_divide(sum(sum_{column}), sum(count_{column}))",
}


def build_snapshot(
    orders: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    *,
    cutoff: datetime | None = None,
    anchor: str = "last_order",
) -> DataFrame:
    """Build the training table with each customer's features at the cutoff and churn label.

    The cutoff defaults to one horizon before the latest order. The horizon starts at the
    customer's last order, or at the cutoff with ``anchor="cutoff"``.
    """
    require_columns(orders, ORDER_COLUMNS, "the orders")
    cutoff = cutoff or latest_cutoff(orders, horizon_days)
    return build_features_as_of(orders, [cutoff], horizon_days).select(
        "customer_id", *FEATURES, churn_label(horizon_days, anchor).alias("churn")
    )


def build_current_features(orders: DataFrame) -> DataFrame:
    """Build the scoring table with each customer's features as of the latest order date."""
    return build_features_as_of(orders, [latest_order_date(orders)]).select(
        "customer_id", *FEATURES
    )


def build_periodic_snapshots(
    orders: DataFrame, cutoffs: Sequence[datetime], horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build a snapshot of the active customers at each cutoff.

    ``churn`` is null for cutoffs that are not yet followed by a full horizon of data.
    """
    is_label_known = F.col("cutoff") <= instant(latest_cutoff(orders, horizon_days))
    return (
        build_features_as_of(orders, cutoffs, horizon_days)
        .filter(F.col("recency_days") < horizon_days)
        .withColumn("churn", F.when(is_label_known, churn_label(horizon_days)))
        .select("cutoff", "customer_id", *FEATURES, "churn")
    )


def build_features_as_of(
    orders: DataFrame,
    cutoffs: Sequence[datetime | None],
    horizon_days: int = HORIZON_DAYS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Build one feature row per cutoff and customer with an order at or before that cutoff.

    Rows also include ``last_order_date`` and ``next_order_date``, the date of the first order
    within one horizon after the cutoff. No other column uses orders after the cutoff.
    """
    calendar = _CutoffCalendar(cutoffs)
    valid_orders = select_customer_orders(orders, source_columns(features))
    horizon_end = calendar.end + day_interval(horizon_days)
    features_df = route_by_key_size(
        calendar.with_period(valid_orders.filter(F.col("order_date") <= horizon_end)),
        "customer_id",
        ordinary=lambda df: _compute_running_features(df, calendar, features),
        busy=lambda df: _features_from_counts(df, calendar, features),
    )
    next_order_date = F.col("next_order_date")
    next_within_horizon = F.when(
        next_order_date <= F.col("cutoff") + day_interval(horizon_days), next_order_date
    )
    return features_df.withColumns(
        {"next_order_date": next_within_horizon, "recency_days": recency_days()}
    )


def source_columns(features: Sequence[str]) -> list[str]:
    """Return the order columns that the features aggregate."""
    return list(
        dict.fromkeys(_source_columns_by_feature(features, *_AGGREGATES).values())
    )


def feature_aggregates(features: Sequence[str], over_clause: str = "") -> list[Column]:
    """Return the per-customer aggregate expression for each feature except recency.

    Nulls are ignored, and ties for the mode resolve to the smallest value. Columns used for
    distinct counts must already be deduplicated, with duplicate values replaced by null.
    """
    templates = {
        name: _AGGREGATES.get(FEATURE_DEFINITIONS[name][0]) for name in features
    }
    return [
        F.expr(f"{templates[name].format(column=column, over=over_clause)} AS {name}")
        for name, column in _source_columns_by_feature(features, *_AGGREGATES).items()
    ]


def _source_columns_by_feature(
    features: Sequence[str], *agg_types: str
) -> dict[str, str]:
    definitions = {name: FEATURE_DEFINITIONS[name] for name in features}
    return {
        name: column
        for name, (agg_type, column) in definitions.items()
        if agg_type in agg_types
    }


class _CutoffCalendar:
    """Sorted, distinct cutoffs. An order's ``period`` is the number of cutoffs before it."""

    def __init__(self, cutoffs: Sequence[datetime | None]) -> None:
        sorted_cutoffs = sorted({cutoff for cutoff in cutoffs if cutoff})
        self._literals = [f"TIMESTAMP_NTZ '{cutoff}'" for cutoff in sorted_cutoffs]
        self.size = len(sorted_cutoffs)
        self.end = instant(max(sorted_cutoffs, default=None))

    def with_period(self, orders: DataFrame) -> DataFrame:
        when_clauses = [
            f"WHEN order_date <= {cutoff} THEN {i}"
            for i, cutoff in enumerate(self._literals)
        ]
        period_sql = f"CASE {' '.join(when_clauses)} WHEN true THEN {self.size} END"
        return orders.selectExpr("*", f"{period_sql} AS period")

    def per_cutoff(
        self, df: DataFrame, start: str = "period", stop: str = ""
    ) -> DataFrame:
        """Explode each row into one row per cutoff that ends a period in ``[start, stop)``.

        By default, the range runs from the row's own period through the last cutoff.
        """
        cutoffs_sql = f"CAST({sql_array(self._literals)} AS array<timestamp_ntz>)"
        slice_sql = f"slice({cutoffs_sql}, {start} + 1, {stop or self.size} - {start})"
        return df.selectExpr("*", f"explode({slice_sql}) AS cutoff")


def _compute_running_features(
    orders: DataFrame, calendar: _CutoffCalendar, features: Sequence[str]
) -> DataFrame:
    """Compute running aggregates per period and forward-fill them across periods without orders."""
    # With one cutoff, duplicates across periods do not matter, so deduplication needs no extra sort.
    dedup_keys = (
        "customer_id, period, {0}" if calendar.size == 1 else "{0}, customer_id"
    )
    dedup_template = f"if(row_number() OVER (PARTITION BY {dedup_keys} ORDER BY period) = 1, {{0}}, NULL)"
    distinct_cols = _source_columns_by_feature(features, "distinct").values()
    deduplicated_df = with_expressions(
        orders.repartition("customer_id"),
        {name: dedup_template.format(name) for name in distinct_cols},
    )

    customer_window = "PARTITION BY customer_id ORDER BY period"
    period_window = f"{customer_window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    period_end_df = (
        deduplicated_df.select(
            "customer_id",
            "period",
            F.expr(
                f"lead(period, 1, {calendar.size + 1}) OVER ({customer_window}) AS next_period"
            ),
            F.expr(f"max(order_date) OVER ({customer_window}) AS last_order_date"),
            F.expr(f"min(order_date) OVER ({period_window}) AS first_in_period"),
            *feature_aggregates(features, f"OVER ({customer_window})"),
        )
        .filter("next_period > period")
        .selectExpr(
            "*", f"lead(first_in_period) OVER ({customer_window}) AS next_order_date"
        )
    )
    features_df = calendar.per_cutoff(period_end_df, stop="next_period")
    return features_df.drop("period", "next_period", "first_in_period")


def _features_from_counts(
    orders: DataFrame, calendar: _CutoffCalendar, features: Sequence[str]
) -> DataFrame:
    """Compute the features for skewed keys using aggregations with fixed-size state per group.

    A single pass pre-aggregates the orders into totals per period and counts per period and value.
    Only these aggregates are replicated for each cutoff.
    """
    value_count_cols = list(
        _source_columns_by_feature(features, "distinct", "median", "mode").values()
    )
    sum_cols = list(
        dict.fromkeys(_source_columns_by_feature(features, "sum", "mean").values())
    )
    period_keys = ["customer_id", "period"]
    kind_exprs = [
        F.when(F.grouping(column) == 0, column) for column in value_count_cols
    ]
    aggregated_df = materialize(
        orders.groupingSets(
            [period_keys, *([*period_keys, column] for column in value_count_cols)],
            *period_keys,
            *value_count_cols,
        ).agg(
            F.coalesce(*kind_exprs, F.lit("totals")).alias("kind"),
            F.count("*").alias("count"),
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
            *[F.sum(column).alias(f"sum_{column}") for column in sum_cols],
            *[F.count(column).alias(f"count_{column}") for column in sum_cols],
        )
    )

    def filter_by_kind(*kinds: str) -> DataFrame:
        return aggregated_df.filter(F.col("kind").isin(*kinds))

    post_cutoff_df = calendar.per_cutoff(filter_by_kind("totals"), "0", "period")
    partial_dfs = [
        post_cutoff_df.groupBy(*_KEYS).agg(F.min("first").alias("next_order_date"))
    ]
    for name, column in _source_columns_by_feature(features, "distinct").items():
        first_seen_df = (
            filter_by_kind(column)
            .groupBy("customer_id", column)
            .agg(F.min("period").alias("period"))
        )
        new_value_counts = first_seen_df.groupBy(*period_keys).agg(
            F.count(column).alias("count")
        )
        partial_dfs.append(
            calendar.per_cutoff(new_value_counts)
            .groupBy(*_KEYS)
            .agg(F.sum("count").alias(name))
        )
    for name, column in _source_columns_by_feature(features, "median").items():
        value_counts = calendar.per_cutoff(filter_by_kind(column))
        partial_dfs.append(
            exact_quantiles(value_counts, _KEYS, column, {name: 0.5}, repeats="count")
        )
    if mode_cols := _source_columns_by_feature(features, "mode"):
        category = F.coalesce(
            *[F.col(column).cast("string") for column in mode_cols.values()]
        )
        mode_exprs = [
            most_frequent(column).cast(orders.schema[column].dataType).alias(name)
            for name, column in mode_cols.items()
        ]
        partial_dfs.append(
            calendar.per_cutoff(
                filter_by_kind(*mode_cols.values()).filter(category.isNotNull())
            )
            .groupBy(*_KEYS, F.col("kind").alias("feature"), category.alias("category"))
            .agg(F.sum("count").alias("count"))
            .groupBy(*_KEYS)
            .agg(*mode_exprs)
        )

    additive_exprs = [
        F.expr(
            f"{_AGGREGATES_FROM_TOTALS[FEATURE_DEFINITIONS[name][0]].format(column=column)} AS {name}"
        )
        for name, column in _source_columns_by_feature(
            features, *_AGGREGATES_FROM_TOTALS
        ).items()
    ]
    grouped_totals = calendar.per_cutoff(filter_by_kind("totals")).groupBy(*_KEYS)
    features_df = grouped_totals.agg(
        F.max("last").alias("last_order_date"), *additive_exprs
    )
    for partial_df in partial_dfs:
        features_df = features_df.join(partial_df, _KEYS, "left")
    return features_df
