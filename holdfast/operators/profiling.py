"""Descriptive statistics of orders and labelled customers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.defaults import HORIZON_DAYS
from holdfast.functions.numbers import nan_to_null, safe_divide
from holdfast.operators.orders import select_customer_orders
from holdfast.operators.reshape import create_names_df, unpivot_columns
from holdfast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact missing and distinct value counts for every column in a single scan."""
    # Adding 0.0 normalizes -0.0 so that both zeros cast to the same string.
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    normalized_df = df.withColumns(
        {name: nan_to_null(F.col(name)) + 0.0 for name in float_cols}
    )
    long_df = unpivot_columns(
        normalized_df, [], df.columns, "string", ("column_name", "value")
    )
    column_names_df = create_names_df(df.sparkSession, df.columns, "column_name")
    missing_count = F.sum(F.when(F.col("value").isNull(), F.col("count")))
    return (
        long_df.groupBy("column_name", "value")
        .count()
        .unionByName(
            column_names_df.withColumn("count", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            missing_count.alias("missing_rows"),
            safe_divide(missing_count, F.sum("count")).alias("missing_share"),
            F.count("value").alias("distinct_values"),
        )
    )


def churn_by_category(
    customers: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Summarize churn rate, recency and browsing behaviour for each categorical feature value."""
    mean_cols = {
        "mean_recency_days": "recency_days",
        "mean_pages_viewed": "avg_pages_viewed",
        "mean_session_duration": "avg_session_duration",
    }
    return (
        unpivot_columns(
            customers,
            ["churn", *mean_cols.values()],
            features,
            "string",
            ("feature", "segment"),
        )
        .filter(F.col("segment").isNotNull())
        .groupBy("feature", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("churn").alias("churners"),
            F.avg("churn").alias("churn_share"),
            *[F.avg(column).alias(name) for name, column in mean_cols.items()],
        )
    )


def churn_correlations(
    customers: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute each numeric feature's mean per class and its Pearson correlation with churn."""
    value, churn = F.col("value"), F.col("churn")
    label = F.when(value.isNotNull(), churn)
    stddev_product = F.stddev_pop(value) * F.stddev_pop(label)
    has_variance = F.min(value) < F.max(value)
    correlation = F.when(
        has_variance, F.try_divide(F.covar_pop(value, label), stddev_product)
    )
    return (
        unpivot_columns(customers, ["churn"], features, "double")
        .unionByName(
            create_names_df(customers.sparkSession, features), allowMissingColumns=True
        )
        .groupBy("feature")
        .agg(
            F.count(value).alias("customers"),
            F.avg(F.when(churn == 1, value)).alias("mean_churned"),
            F.avg(F.when(churn == 0, value)).alias("mean_retained"),
            correlation.alias("correlation"),
        )
    )


def monthly_cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by first order month.

    Orders are first deduplicated by customer and month, so window partitions have at most one row
    per month.
    """
    month = F.trunc(F.col("order_date").cast("date"), "month").alias("month")
    months_since = F.months_between("month", "cohort").cast("int").alias("months_since")
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        select_customer_orders(orders)
        .select("customer_id", month)
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", months_since)
        .agg(F.count("*").alias("customers"))
        .withColumn("retention", F.col("customers") / cohort_size)
    )


def estimate_medians(
    customers: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each feature's median using fixed-size sketches.

    The relative rank error is at most ``1 / accuracy``.
    """
    value = F.col("value")
    return (
        unpivot_columns(customers, [], features, "double")
        .withColumn("is_missing", value.isNull())
        .unionByName(
            create_names_df(customers.sparkSession, features), allowMissingColumns=True
        )
        .groupBy("feature")
        .agg(
            F.count(value).alias("customers"),
            F.count_if("is_missing").alias("missing"),
            F.percentile_approx(value, 0.5, accuracy).alias("approx_median"),
        )
    )


def estimate_active_customers(
    orders: DataFrame, window_days: int = HORIZON_DAYS
) -> DataFrame:
    """Estimate daily and trailing-window distinct customer counts for each day with orders.

    Orders are aggregated into one HyperLogLog sketch per day, so only the sketches are replicated
    across the window.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K)
    daily_sketches = (
        select_customer_orders(orders)
        .groupBy(F.col("order_date").cast("date").alias("day"))
        .agg(F.count("*").alias("rows"), customer_sketch.alias("sketch"))
    )

    def get_order_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("day") == F.col("order_day"), value))

    window_end_dates = F.sequence("day", F.date_add("day", window_days - 1))
    return (
        daily_sketches.withColumn("order_day", F.explode(window_end_dates))
        .groupBy("order_day")
        .agg(
            get_order_day_value(F.col("rows")).alias("order_rows"),
            get_order_day_value(F.hll_sketch_estimate("sketch")).alias(
                "daily_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers"),
        )
        .filter(F.col("order_rows").isNotNull())
    )
