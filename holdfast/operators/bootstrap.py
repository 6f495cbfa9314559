"""Bootstrap confidence intervals for average precision.

Uses the Poisson bootstrap: every row gets a Poisson(1) weight in each resample, so resamples are
never materialized. Class totals are sampled per score range and accumulated across ranges. Each
range then distributes its totals over its scores and computes a partial precision sum.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.defaults import SEED
from holdfast.functions.numbers import safe_divide
from holdfast.operators.curves import score_counts
from holdfast.operators.ordering import RANGE_COLUMN, with_range_ids
from holdfast.sources.workspace import materialize


def average_precision_intervals(
    scores: DataFrame,
    by: Sequence[str],
    resamples: int = 400,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return each group's ``support``, exact ``pr_auc`` and percentile confidence interval."""
    range_keys = [*by, RANGE_COLUMN]
    counts, _ = with_range_ids(
        score_counts(scores, by), [*map(F.col, by), -F.col("threshold")]
    )
    resampled = materialize(_resample_range_totals(counts, range_keys, resamples, seed))
    cumulative_window = Window.partitionBy(*by, "resample").orderBy(RANGE_COLUMN)
    totals = resampled.withColumns(
        {
            "tp_before": F.sum("churners").over(cumulative_window) - F.col("churners"),
            "fp_before": F.sum("others").over(cumulative_window) - F.col("others"),
        }
    )
    passthrough_cols = [*by, "resample", "churners", "others"]

    def compute_precision_sums(
        range_counts: pd.DataFrame, range_totals: pd.DataFrame
    ) -> pd.DataFrame:
        range_counts = range_counts.sort_values("threshold", ascending=False)
        range_totals = range_totals.sort_values("resample")
        observed = (
            range_counts["churners"].to_numpy(),
            range_counts["others"].to_numpy(),
        )
        rng = np.random.default_rng([int(range_totals["seed"].iloc[0]) % 2**64, 1])

        def sample_counts(total: int, row_counts: np.ndarray) -> np.ndarray:
            sampled = np.zeros_like(row_counts)
            nonzero_idx = np.flatnonzero(row_counts)
            if total:
                sampled[nonzero_idx] = rng.multinomial(
                    total, row_counts[nonzero_idx] / row_counts.sum()
                )
            return sampled

        precision_sums = []
        for row in range_totals.itertuples():
            churners, others = observed
            if row.resample:
                churners = sample_counts(row.churners, churners)
                others = sample_counts(row.others, others)
            tp = row.tp_before + churners.cumsum()
            fp = row.fp_before + others.cumsum()
            precision_sums.append(churners @ (tp / np.maximum(tp + fp, 1)))
        return range_totals[passthrough_cols].assign(precision_sum=precision_sums)

    resample_metrics = (
        counts.groupBy(*range_keys)
        .cogroup(totals.groupBy(*range_keys))
        .applyInPandas(
            compute_precision_sums,
            totals.select(*passthrough_cols).schema.add("precision_sum", "double"),
        )
        .groupBy(*by, "resample")
        .agg(
            F.sum(F.col("churners") + F.col("others")).alias("rows"),
            safe_divide(F.sum("precision_sum"), F.sum("churners")).alias("ap"),
        )
    )
    is_observed = F.col("resample") == 0
    tail_prob = (1 - confidence) / 2
    return resample_metrics.groupBy(*by).agg(
        F.max(F.when(is_observed, F.col("rows"))).alias("support"),
        F.max(F.when(is_observed, F.col("ap"))).alias("pr_auc"),
        F.percentile(F.when(~is_observed, F.col("ap")), tail_prob).alias("ap_low"),
        F.percentile(F.when(~is_observed, F.col("ap")), 1 - tail_prob).alias("ap_high"),
    )


def _resample_range_totals(
    counts: DataFrame, range_keys: Sequence[str], resamples: int, seed: int
) -> DataFrame:
    """Sample each range's class totals for every resample. Resample 0 is the observed data."""

    @F.pandas_udf("churners array<bigint>, others array<bigint>")
    def sample_totals(
        seeds: pd.Series, churners: pd.Series, others: pd.Series
    ) -> pd.DataFrame:
        samples = []
        for range_seed, *observed in zip(seeds, churners, others):
            rng = np.random.default_rng([range_seed % 2**64, 0])
            samples.append(
                [np.append(total, rng.poisson(total, resamples)) for total in observed]
            )
        return pd.DataFrame(samples, columns=["churners", "others"])

    range_seed = F.xxhash64(F.lit(seed), *range_keys)
    return (
        counts.groupBy(*range_keys)
        .agg(F.sum("churners").alias("churners"), F.sum("others").alias("others"))
        .withColumn("seed", range_seed)
        .select(
            *range_keys, "seed", sample_totals("seed", "churners", "others").alias("of")
        )
        .select("*", F.posexplode("of.churners").alias("resample", "churners"))
        .withColumn("others", F.get("of.others", F.col("resample")))
        .drop("of")
    )
