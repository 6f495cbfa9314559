"""Check that approximate jobs match exact results within their stated error bounds."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from holdfast.operators.binned_quality import estimate_quality
from holdfast.operators.bootstrap import average_precision_intervals
from holdfast.operators.profiling import estimate_active_customers
from holdfast.plans.behaviour import approx_active_customers, approx_feature_medians
from holdfast.plans.evaluation import approx_holdout_evaluation
from holdfast.plans.fairness import bootstrap_ap_interval
from holdfast.plans.inputs import load_training_customers
from tests.brute_force import average_precision
from tests.builders import NAN, parse_timestamp, make_order, make_orders_df, make_df
from tests.comparison import assert_rows


def read_labelled_scores(data_dir):
    return pd.read_parquet(f"{data_dir}/holdout_scores.parquet").dropna(
        subset=["churn", "score"]
    )


def assert_close_to_exact(estimate, scored):
    churn = scored.churn.to_numpy()
    score = scored.score.to_numpy()

    def compute_f1(threshold):
        predicted = score >= threshold
        return 2 * churn[predicted].sum() / (predicted.sum() + churn.sum())

    assert (estimate.support, estimate.churners) == (len(churn), churn.sum())
    assert estimate.approx_ap == pytest.approx(
        average_precision(churn, score), abs=0.002
    )
    assert estimate.approx_f1 == pytest.approx(compute_f1(estimate.threshold))
    assert estimate.approx_f1 >= max(map(compute_f1, np.unique(score))) - 0.002


def test_binned_quality_is_close_to_exact(spark, medium_data):
    scores_by_model = read_labelled_scores(medium_data).groupby("model_name")
    estimates = approx_holdout_evaluation(spark, medium_data).collect()
    assert len(estimates) == len(scores_by_model)
    for estimate in estimates:
        assert_close_to_exact(estimate, scores_by_model.get_group(estimate.model_name))


def test_scores_in_single_bin_are_evaluated_exactly(spark):
    rng = np.random.default_rng(5)
    risk = rng.random(400)
    churn = (rng.random(400) < risk).astype(int)
    scored = pd.DataFrame(
        {"model": "narrow", "churn": churn, "score": 0.5 + risk * 1e-9}
    )
    df = make_df(
        spark, "model string, churn int, score double", scored.to_dict("records")
    )
    (estimate,) = estimate_quality(df, ["model"]).collect()
    assert_close_to_exact(estimate, scored)


def test_approx_medians_are_within_rank_error(spark, medium_data):
    snapshot = load_training_customers(spark, medium_data).toPandas()
    estimates = approx_feature_medians(spark, medium_data).collect()
    assert len(estimates) == 13
    for feature, non_null_count, null_count, median in estimates:
        values = snapshot[feature].dropna()
        assert (non_null_count, null_count) == (
            len(values),
            len(snapshot) - len(values),
        )
        non_median = values[~np.isclose(values, median, rtol=1e-9, atol=0)]
        assert (
            max((non_median < median).sum(), (non_median > median).sum())
            <= 0.501 * non_null_count + 1
        )


def test_active_customer_estimates_are_within_five_percent(spark, medium_data):
    orders = pd.read_parquet(f"{medium_data}/market_orders.parquet")
    orders = orders.dropna(subset=["customer_id", "order_date"])
    customers_by_day = orders.groupby(orders.order_date.dt.date).customer_id.agg(list)
    estimates = approx_active_customers(spark, medium_data).collect()
    assert len(estimates) == len(customers_by_day)
    for day, row_count, daily_active, rolling_active in estimates:
        assert row_count == len(customers_by_day[day])
        assert daily_active == pytest.approx(
            len(set(customers_by_day[day])), rel=0.05, abs=2
        )
        window_customers = set().union(*customers_by_day[day - timedelta(59) : day])
        assert rolling_active == pytest.approx(len(window_customers), rel=0.05, abs=2)


def test_active_window_spans_sixty_days_and_counts_empty_string_id(spark):
    rows = [
        ("", "2024-01-01"),
        ("A", "2024-02-29"),
        ("A", "2024-03-01"),
        (None, "2024-03-02"),
    ]
    estimates = estimate_active_customers(
        make_orders_df(spark, [make_order("o", *row) for row in rows])
    )
    expected = [
        (parse_timestamp(day).date(), 1, 1, active)
        for (_, day), active in zip(rows, [1, 2, 1])
    ]
    assert_rows(estimates, expected)


def test_bootstrap_interval_matches_brute_force_resampling(spark, small_data):
    groups = read_labelled_scores(small_data).groupby(["model_name", "device_type"])
    intervals = bootstrap_ap_interval(spark, small_data).collect()
    assert len(intervals) == (groups.size() >= 100).sum() > 0
    rng = np.random.default_rng(0)
    for model, device, support, pr_auc, ci_lower, ci_upper in intervals:
        churn, score = (
            groups.get_group((model, device))[["churn", "score"]].to_numpy().T
        )
        assert support == len(churn) and pr_auc == pytest.approx(
            average_precision(churn, score)
        )
        sample_indices = rng.integers(support, size=(600, support))
        resampled_ap = np.array(
            [average_precision(churn[idx], score[idx]) for idx in sample_indices]
        )
        assert 0.003 < (resampled_ap < ci_lower).mean() < 0.07
        assert 0.003 < (resampled_ap > ci_upper).mean() < 0.07


def test_bootstrap_handles_single_class_and_ties_regardless_of_partitioning(spark):
    rows = [("loyal", 0, 0.2)] * 50 + [
        ("tied", 1, 0.5),
        ("tied", 0, 0.5),
        ("tied", 1, NAN),
    ] * 5000
    scores = make_df(spark, "model string, churn int, score double", rows)
    single_class, tied = sorted(
        average_precision_intervals(scores, ["model"]).collect()
    )
    assert tuple(single_class) == ("loyal", 50, 0.0, 0.0, 0.0)
    assert tied[1:] == pytest.approx((10_000, 0.5, 0.4902, 0.5098), abs=0.002)
    assert_rows(
        average_precision_intervals(scores.repartition(7), ["model"]),
        [single_class, tied],
    )
