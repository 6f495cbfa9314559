"""Campaign targeting and churn risk aggregation for scored customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.defaults import HORIZON_DAYS, RISK_THRESHOLD
from holdfast.functions.numbers import round_for_comparison
from holdfast.operators.ordering import with_rank

# Columns a campaign manager needs to tailor an offer.
OFFER_FEATURES = (
    "recency_days",
    "total_spend",
    "city",
    "preferred_category",
    "preferred_device",
)


def filter_active_customers(
    scored: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Keep active customers. Those inactive for a full horizon have already churned."""
    return scored.filter(F.col("recency_days") < horizon_days)


def rank_at_risk(scored: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Rank at-risk customers by descending log-odds, which separate scores that round to 1."""
    at_risk = scored.filter(F.col("score") >= threshold)
    candidates = at_risk.select("customer_id", "log_odds", "score", *OFFER_FEATURES)
    sort_keys = [-round_for_comparison(F.col("log_odds")), F.col("customer_id")]
    ranked = with_rank(candidates, [], sort_keys, "campaign_rank")
    return ranked.select("customer_id", "campaign_rank", "score", *OFFER_FEATURES)


def aggregate_risk(scored: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Aggregate customers, expected churners and spend at risk into a city-by-device cube."""
    dimensions = ["city", "preferred_device"]
    measures = {
        "customers": F.count("*"),
        "flagged": F.count_if(F.col("score") >= threshold),
        "expected_churners": F.sum("score"),
        "spend_at_risk": F.sum(F.col("score") * F.col("total_spend")),
    }
    grain = F.lit(["city_device", "city", "device", "total"])[
        F.grouping_id().cast("int")
    ]

    def label_subtotal(name: str) -> Column:
        return F.coalesce(name, F.lit("(all)")).alias(name)

    # Pre-aggregate to the finest grain, because cube replicates its input for every grouping set.
    return (
        scored.fillna("(unknown)", dimensions)
        .groupBy(*dimensions)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .cube(*dimensions)
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in measures])
        .select("grain", *map(label_subtotal, dimensions), *measures)
    )
