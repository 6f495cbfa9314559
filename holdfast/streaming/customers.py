"""Customer features and risk scores, updated incrementally from a stream of orders."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdfast.defaults import RISK_THRESHOLD
from holdfast.functions.quality import prediction
from holdfast.models.linear import LinearModel
from holdfast.operators.features import feature_aggregates, source_columns
from holdfast.operators.orders import select_customer_orders
from holdfast.plans.inputs import deployed_model
from holdfast.schema import FEATURES
from holdfast.sources.versioned import VersionedTable
from holdfast.sources.workspace import result_folder
from holdfast.streaming.batches import replay_table, start_upserts

LIVE_FEATURES = (
    "orders_count",
    "total_spend",
    "avg_order_value",
    "avg_rating",
    "preferred_device",
)


def running_features(orders: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each customer's ``last_order_date`` and their features as of that order.

    A batch updates only its own customers' state and is partially aggregated before the shuffle.
    Deduplication keeps one state row per order id, spread over all partitions, so a customer's
    state holds only sums and one counter per distinct age and category. There is no watermark, so
    late orders are never dropped.
    """
    valid_orders = select_customer_orders(
        orders, ["order_id", *source_columns(features)]
    )
    new_orders = (
        valid_orders.select("customer_id", "order_id").dropna().dropDuplicates()
    )
    return (
        valid_orders.drop("order_id")
        .unionByName(
            _partition_counts_by_customer(new_orders), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(
            F.zeroifnull(F.sum("new_orders")).alias("orders_count"),
            *feature_aggregates([name for name in features if name != "orders_count"]),
            F.lit(0).cast("bigint").alias("recency_days"),
            F.max("order_date").alias("last_order_date"),
        )
        .select("customer_id", *features, "last_order_date")
    )


def _partition_counts_by_customer(orders: DataFrame) -> DataFrame:
    """Compute partial ``new_orders`` counts and repartition them by customer.

    The downstream aggregation builds and shuffles a full buffer for every partition a customer
    appears in, and order ids are spread across partitions. Counting before the repartition limits
    skew: even a hot key sends only one row per Arrow batch.
    """

    def count_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["customer_id"].value_counts().flatten()
            yield pa.record_batch(counts, names=["customer_id", "new_orders"])

    schema = StructType([orders.schema["customer_id"]]).add("new_orders", "long")
    return (
        orders.select("customer_id")
        .mapInArrow(count_orders, schema)
        .repartition("customer_id")
    )


def customers_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of the feature update or risk scoring job."""
    return VersionedTable(spark, f"{output}/customers", ["customer_id"])


def start_feature_updates(
    orders: DataFrame,
    output: str,
    features: Sequence[str] = LIVE_FEATURES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the features of the customers in each batch of orders."""
    table = customers_table(orders.sparkSession, output)
    return start_upserts(
        running_features(orders, features),
        table,
        f"{output}/checkpoint",
        trigger_interval,
    )


def start_risk_scoring(
    orders: DataFrame,
    model: LinearModel,
    output: str,
    threshold: float = RISK_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a new score for the customers in each batch of orders."""
    scores = model.score(running_features(orders, FEATURES)).select(
        "customer_id",
        F.col("last_order_date").alias("scored_as_of"),
        "score",
        prediction(threshold).alias("prediction"),
    )
    table = customers_table(orders.sparkSession, output)
    return start_upserts(scores, table, f"{output}/checkpoint", trigger_interval)


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the orders as a stream and return each customer's live features."""
    output = result_folder(spark, "live-features")
    orders = replay_table(spark, data_dir, "market_orders")
    start_feature_updates(orders, output).awaitTermination()
    return customers_table(spark, output).read()


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the orders as a stream and return risk scores as of each customer's latest order."""
    output = result_folder(spark, "live-scores")
    orders = replay_table(spark, data_dir, "market_orders")
    start_risk_scoring(
        orders, deployed_model(spark, data_dir), output
    ).awaitTermination()
    return customers_table(spark, output).read()
