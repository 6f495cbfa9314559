"""Feature drift between the training data and the customers being scored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.ordering import exact_quantiles
from holdfast.operators.reshape import unpivot_columns
from holdfast.operators.skew import lookup_join
from holdfast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# Additive smoothing keeps the PSI finite when a bin is empty in one of the datasets.
_PSEUDO_COUNT = 0.5

# Values within this tolerance above a bin edge count as equal to it, to absorb rounding error.
_EDGE_TOLERANCE = 1e-9


def compute_psi(
    train_df: DataFrame,
    current_df: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Compute each feature's population stability index (PSI).

    Numeric features are binned by exact training deciles and categorical features by category,
    with an extra bin for missing values. A PSI of about 0.25 or more suggests retraining.
    """
    deciles = {f"decile_{i}": i / 10 for i in range(1, 10)}
    bin_edges = exact_quantiles(
        unpivot_columns(train_df, [], numeric, "double"), ["feature"], "value", deciles
    )
    combined_df = train_df.withColumn("is_train", F.lit(True)).unionByName(
        current_df.withColumn("is_train", F.lit(False)), allowMissingColumns=True
    )
    bin_index = sum(
        (F.col("value") > F.col(edge) + _EDGE_TOLERANCE).cast("int") for edge in deciles
    )
    numeric_df = lookup_join(
        unpivot_columns(combined_df, ["is_train"], numeric, "double"),
        bin_edges,
        ["feature"],
        "left",
    )
    bin_counts = (
        numeric_df.select(
            "is_train", "feature", bin_index.cast("string").alias("value")
        )
        .unionByName(unpivot_columns(combined_df, ["is_train"], categorical, "string"))
        .groupBy("feature", "value")
        .agg(
            (F.count_if("is_train") + _PSEUDO_COUNT).alias("then"),
            (F.count_if(~F.col("is_train")) + _PSEUDO_COUNT).alias("now"),
        )
    )

    # The log ratio can use counts instead of proportions: the totals cancel between the two means.
    def mean_log_ratio(weight_col: str) -> Column:
        return F.sum(F.col(weight_col) * F.log(F.col("now") / F.col("then"))) / F.sum(
            weight_col
        )

    return bin_counts.groupBy("feature").agg(
        F.count("*").alias("bins"),
        (mean_log_ratio("now") - mean_log_ratio("then")).alias("psi"),
    )
