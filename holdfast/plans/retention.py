"""End-to-end pipeline from order CSV files to a tuned model, its reports and a campaign list."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.defaults import HORIZON_DAYS, RISK_THRESHOLD
from holdfast.functions.quality import prediction
from holdfast.models.candidates import (
    Candidate,
    SavedModel,
    default_grid,
    read_candidates,
)
from holdfast.models.explanations import largest_contributions
from holdfast.models.recipe import Recipe
from holdfast.models.tuning import family_winners, refit, search, winning_candidates
from holdfast.operators.campaigns import filter_active_customers
from holdfast.operators.curves import best_f1_summary, threshold_counts
from holdfast.operators.features import build_snapshot, build_current_features
from holdfast.operators.gaps import RHYTHM_FEATURES, with_purchase_rhythm
from holdfast.operators.labels import class_shares
from holdfast.operators.ordering import with_rank
from holdfast.operators.orders import latest_cutoff, latest_order_date
from holdfast.operators.sampling import filter_holdout, filter_train, with_split
from holdfast.plans.reports import write_quality_reports
from holdfast.sources.line_archive import restore_files
from holdfast.sources.order_csv import load_orders
from holdfast.sources.tables import (
    is_write_complete,
    read_table,
    write_once,
    write_table,
)
from holdfast.sources.workspace import fresh_folder, materialize, result_folder

NUM_RISK_REASONS = 3

# Round scores before ranking to remove floating-point noise caused by summation order.
_SCORE_DECIMALS = 12


def retention_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``run_retention`` on the archived CSV files, using the candidate table as the grid."""
    csv_folder, grid = _restore_archived_inputs(spark, data_dir)
    return run_retention(
        spark, csv_folder, result_folder(spark, "retention"), grid=grid
    )


def retention_campaign_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``run_campaign`` with the archived CSV files, candidate grid and ``RISK_THRESHOLD``."""
    csv_folder, grid = _restore_archived_inputs(spark, data_dir)
    output = result_folder(spark, "campaign-run")
    return run_campaign(spark, csv_folder, output, grid=grid, threshold=RISK_THRESHOLD)


def run_retention(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    horizon_days: int = HORIZON_DAYS,
    grid: Sequence[Candidate] | None = None,
    threshold: float | None = None,
    recipe: Recipe = Recipe(),
    anchor: str = "last_order",
) -> DataFrame:
    """Load, label, split, tune, refit, score and report, then return per-customer results.

    Each stage writes its result under ``output`` and is skipped if already complete, so an
    interrupted run resumes from the first incomplete stage. Rerunning with a different threshold
    only updates the saved threshold and the reports. The default threshold maximizes F1 on the test
    set, which makes the reported F1 somewhat optimistic but does not affect average precision.

    The recipe may include any of the snapshot features and ``RHYTHM_FEATURES``.
    """
    grid = grid or default_grid()
    _check_and_record_settings(
        spark,
        output,
        csv_folder=csv_folder,
        horizon_days=horizon_days,
        anchor=anchor,
        grid=[asdict(candidate) for candidate in grid],
        recipe=asdict(recipe),
    )
    if not is_write_complete(spark, f"{output}/orders"):
        load_orders(spark, csv_folder, output)

    def build_split_snapshot() -> DataFrame:
        orders = spark.read.parquet(f"{output}/orders")
        cutoff = latest_cutoff(orders, horizon_days)
        snapshot = build_snapshot(orders, horizon_days, cutoff=cutoff, anchor=anchor)
        return with_split(
            _add_recipe_features(snapshot, orders, cutoff, recipe), seed=recipe.seed
        )

    customers = write_once(spark, f"{output}/customers", build_split_snapshot)
    write_once(spark, f"{output}/class_distribution", lambda: class_shares(customers))

    train = filter_train(customers)
    tune = partial(search, train, grid, recipe=recipe, progress=f"{output}/fold_scores")
    leaderboard = write_once(spark, f"{output}/leaderboard", tune)
    (best_candidate,) = winning_candidates(
        family_winners(leaderboard).filter("selected")
    )
    saved_model = SavedModel(spark, f"{output}/model")
    if not saved_model.exists():
        refit(train, best_candidate, saved_model.path, recipe)
    write_once(spark, f"{output}/explanation", saved_model.explanation)

    def score_all_customers() -> DataFrame:
        device = F.col("preferred_device").alias("device_type")
        scored = saved_model.load().score(customers)
        return scored.select("customer_id", "churn", "split", "score", device, "city")

    scores = write_once(spark, f"{output}/scores", score_all_customers)
    test_summary = best_f1_summary(
        threshold_counts(filter_holdout(scores), []), []
    ).first()
    threshold = test_summary.threshold if threshold is None else float(threshold)
    # The threshold is saved first and the summary last, so reports are current only if both match.
    if (
        threshold_changed := not saved_model.has_threshold()
        or saved_model.threshold() != threshold
    ):
        saved_model.write_threshold(threshold)
    if (
        threshold_changed
        or _read_summary_threshold(spark, f"{output}/reports/summary") != threshold
    ):
        write_quality_reports(
            filter_holdout(scores), [], f"{output}/reports", threshold
        )

    return scores.select(
        "customer_id",
        "churn",
        "split",
        "score",
        prediction(threshold).alias("prediction"),
        F.lit(best_candidate.model_family).alias("model_family"),
        F.lit(threshold).alias("threshold"),
        F.lit(test_summary.pr_auc).alias("test_ap"),
    )


def run_campaign(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    horizon_days: int = HORIZON_DAYS,
    grid: Sequence[Candidate] | None = None,
    threshold: float | None = None,
    recipe: Recipe = Recipe(),
    anchor: str = "last_order",
) -> DataFrame:
    """Call ``run_retention``, then use its model to score, rank and explain active customers' risk.

    Write all active customers to ``<output>/active_customers`` and the flagged subset to
    ``<output>/campaign_list``.
    """
    run_retention(
        spark, csv_folder, output, horizon_days, grid, threshold, recipe, anchor
    )
    saved_model = SavedModel(spark, f"{output}/model")
    customers = customers_to_score(spark.read.parquet(f"{output}/orders"), recipe)
    # Materialize first: explanations are only parallelized across all cores for materialized input.
    customers = materialize(filter_active_customers(customers, horizon_days))
    reasons = largest_contributions(NUM_RISK_REASONS)
    explanations = (
        saved_model.load()
        .contributions(customers)
        .withColumn("score", F.round("score", _SCORE_DECIMALS))
        .select(
            "customer_id",
            "recency_days",
            "score",
            prediction(saved_model.threshold()).alias("prediction"),
            reasons["feature"].alias("reasons"),
            reasons["contribution"].alias("contributions"),
        )
    )
    ranked = with_rank(
        explanations, [], [-F.col("score"), F.col("customer_id")], "rank"
    ).select(
        "customer_id",
        "recency_days",
        "score",
        "prediction",
        F.when(F.col("prediction") == 1, F.col("rank")).alias("campaign_rank"),
        "reasons",
        "contributions",
        F.lit(saved_model.description()[0].model_family).alias("model_family"),
        F.lit(spark.read.parquet(f"{output}/reports/summary").first().pr_auc).alias(
            "test_ap"
        ),
    )
    active_customers = write_table(ranked, f"{output}/active_customers")
    write_table(
        active_customers.filter("prediction = 1").orderBy("campaign_rank"),
        f"{output}/campaign_list",
    )
    return active_customers


def customers_to_score(orders: DataFrame, recipe: Recipe) -> DataFrame:
    """Build customer features as of the latest order date, including any the recipe requires."""
    return _add_recipe_features(
        build_current_features(orders), orders, latest_order_date(orders), recipe
    )


def _add_recipe_features(
    customers: DataFrame, orders: DataFrame, cutoff: datetime | None, recipe: Recipe
) -> DataFrame:
    if set(recipe.features).isdisjoint(RHYTHM_FEATURES):
        return customers
    return with_purchase_rhythm(customers, orders, cutoff)


def _restore_archived_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[str, list[Candidate]]:
    archive = read_table(spark, data_dir, "order_csv_lines")
    grid = read_candidates(read_table(spark, data_dir, "model_candidates"))
    return restore_files(archive, fresh_folder(spark, "exports")), grid


def _read_summary_threshold(spark: SparkSession, summary_path: str) -> float | None:
    return (
        spark.read.parquet(summary_path).first().threshold
        if is_write_complete(spark, summary_path)
        else None
    )


def _check_and_record_settings(
    spark: SparkSession, output: str, **settings: object
) -> None:
    """Record the run settings and raise on a mismatch, so stale stage outputs are never reused."""
    settings_json = json.dumps(settings, sort_keys=True)
    settings_df = spark.range(1).select(F.lit(settings_json).alias("settings"))
    if (
        write_once(spark, f"{output}/settings", lambda: settings_df).first().settings
        != settings_json
    ):
        raise ValueError(
            f"{output} holds a run with other settings; choose a new output folder"
        )
