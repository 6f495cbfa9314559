"""Walk-forward backtesting: simulate periodic retraining to measure historical performance."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.defaults import HORIZON_DAYS
from holdfast.functions.times import day_interval, instant
from holdfast.models.linear import LinearModel
from holdfast.models.linear_training import fit_logistic_per_group
from holdfast.operators.skew import lookup_join
from holdfast.sources.tables import collect_config_rows
from holdfast.sources.workspace import materialize


def backtest(snapshots: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Score each labelled periodic snapshot with a model trained on labels known at its cutoff.

    Training uses snapshots at least ``horizon_days`` older. Testing starts once they have both classes.
    """
    labelled = materialize(snapshots.filter(F.col("churn").isNotNull()))
    cutoff_labels = collect_config_rows(
        labelled.select("cutoff", "churn").distinct(), "cutoffs"
    )
    first_seen = [
        min((cutoff for cutoff, churn in cutoff_labels if churn == label), default=None)
        for label in (0, 1)
    ]
    start = (
        None if None in first_seen else max(first_seen) + timedelta(days=horizon_days)
    )
    test_cutoffs = sorted(
        {cutoff for cutoff, _ in cutoff_labels if start and cutoff >= start}
    )
    columns = ["cutoff", "customer_id", "churn"]
    if not test_cutoffs:
        placeholder_cols = {
            "training_rows": F.lit(0).cast("bigint"),
            "score": F.lit(0.0),
        }
        return labelled.select(*columns).withColumns(placeholder_cols).limit(0)

    label_known_at = F.col("cutoff") + day_interval(horizon_days)
    eligible_cutoffs = F.filter(
        F.array(*map(instant, test_cutoffs)), lambda cutoff: cutoff >= label_known_at
    )
    train_df = materialize(labelled.withColumn("cutoff", F.explode(eligible_cutoffs)))
    train_counts = train_df.groupBy("cutoff").agg(F.count("*").alias("training_rows"))
    models = LinearModel(
        fit_logistic_per_group(train_df, ["cutoff"]).terms, ("cutoff",)
    )
    scored = models.score(lookup_join(labelled, train_counts, ["cutoff"]))
    return scored.select(*columns, "training_rows", "score")
