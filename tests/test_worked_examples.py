"""Test jobs against hand-calculated results for a dataset of four customers and 29 scores."""

import csv
import math

import pytest

from holdfast.plans import (
    behaviour,
    evaluation,
    fairness,
    labelling,
    oversight,
    preparation,
    scoring,
)
from tests.builders import (
    MODEL_SCHEMA,
    NAN,
    parse_timestamp,
    make_order,
    make_orders_df,
    make_df,
)
from tests.comparison import assert_rows

OSLO_BOOKS = {"city": "Oslo", "product_category": "Books", "device_type": "Mobile"}
OSLO_TOYS = {"city": "Oslo", "product_category": "Toys"}

# The cutoff is 31 January. A reorders after exactly 60 days, B after 100 and C never; D is new.
ORDERS = [
    make_order("a1", "A", "2024-01-01", total_amount=10, pages_viewed=2, **OSLO_BOOKS),
    make_order("a2", "A", "2024-01-21", total_amount=30, pages_viewed=4, **OSLO_BOOKS),
    make_order("a3", "A", "2024-03-21", total_amount=20, **OSLO_BOOKS),
    *[make_order("b1", "B", "2023-11-22", total_amount=100, **OSLO_TOYS)] * 2,
    make_order("b2", "B", "2024-03-01", total_amount=50, **OSLO_TOYS),
    make_order(
        "c1", "C", "2024-01-21", total_amount=NAN, city="oslo", product_category="Books"
    ),
    make_order("c2", "C", None, total_amount=7),
    make_order("d1", "D", "2024-03-26", total_amount=60, device_type="Mobile"),
    make_order("e1", None, "2024-03-31"),
]

# Churn odds triple for every 20 days of recency beyond day 10, and fall to a third outside Oslo.
# As of the latest order date, A scores 0.5, B 0.75, C (inactive) 0.9, and D about 0.2.
LN3 = math.log(3)
MODEL = [
    ("recency_days", None, 0.0, 10.0, 20.0, LN3),
    ("city", "Oslo", 0.0, 1.0, 0.0, LN3),
]
EXPECTED_SCORE_D = 1 / (1 + 3**1.25)

SCORES = [
    *[("m", 1, 0.9, "Mobile", "X")] * 4,
    ("m", 0, 0.9, "Mobile", "X"),
    *[("m", 0, 0.2, "Mobile", "X")] * 5,
    *[("m", 1, 0.35, None, "Y"), ("m", 0, 0.35, None, "Y")] * 5,
    *[("calm", 0, 0.1, None, "")] * 9,
    *[
        ("calm", 1, NAN, None, ""),
        ("calm", 1, None, None, ""),
        ("calm", None, 0.5, None, ""),
    ],
]


def write_input_tables(spark, input_dir, orders, scores):
    scores_schema = (
        "model_name string, churn int, score double, device_type string, city string"
    )
    cutoffs = [
        (parse_timestamp("2024-01-11"),),
        (parse_timestamp("2024-01-31"),),
        (parse_timestamp("2024-03-11"),),
    ]
    tables = {
        "market_orders": make_orders_df(spark, orders),
        "holdout_scores": make_df(spark, scores_schema, scores),
        "deployed_model": make_df(spark, MODEL_SCHEMA, MODEL),
        "snapshot_cutoffs": make_df(spark, "cutoff timestamp_ntz", cutoffs),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_input_tables(spark, tmp_path_factory.mktemp("shop"), ORDERS, SCORES)


def test_churn_by_segment(spark, shop):
    assert_rows(
        behaviour.churn_by_segment(spark, shop),
        [
            ("city", "Oslo", 2, 1, 0.5, 40.0, 3.0, None),
            ("city", "oslo", 1, 1, 1.0, 10.0, None, None),
            ("preferred_category", "Books", 2, 1, 0.5, 10.0, 3.0, None),
            ("preferred_category", "Toys", 1, 1, 1.0, 70.0, None, None),
            ("preferred_device", "Mobile", 1, 0, 0.0, 10.0, 3.0, None),
        ],
    )


def test_correlations_are_null_for_constant_single_and_missing_values(spark, shop):
    expected = [
        ("recency_days", 3, 40.0, 10.0, 0.5),
        ("total_quantity", 3, 0.0, 0.0, None),
        ("avg_pages_viewed", 1, None, 3.0, None),
        ("age", 0, None, None, None),
    ]
    actual = {
        row.feature: row
        for row in behaviour.feature_churn_correlation(spark, shop).collect()
    }
    assert len(actual) == 13
    assert_rows([actual[feature] for feature, *_ in expected], expected)


def test_category_gaps_ignore_duplicates_and_include_day_60(spark, shop):
    assert_rows(
        behaviour.category_repurchase_gaps(spark, shop),
        [("Books", 2, 1, 40.0, 56.0, 1.0), ("Toys", 1, 1, 100.0, 100.0, 0.0)],
    )


def test_cohort_retention(spark, shop):
    november, january, march = (
        parse_timestamp(f"{m}-01").date() for m in ("2023-11", "2024-01", "2024-03")
    )
    assert_rows(
        behaviour.cohort_retention(spark, shop),
        [
            (november, 0, 1, 1.0),
            (november, 4, 1, 1.0),
            (january, 0, 2, 1.0),
            (january, 2, 1, 0.5),
            (march, 0, 1, 1.0),
        ],
    )


def test_each_horizon_has_its_own_cutoff(spark, shop):
    assert_rows(
        labelling.horizon_sensitivity(spark, shop),
        [
            (30, parse_timestamp("2024-03-01"), 3, 3, 1.0, 1),
            (60, parse_timestamp("2024-01-31"), 3, 2, 2 / 3, 1),
            (90, parse_timestamp("2024-01-01"), 2, 1, 0.5, 1),
            (120, parse_timestamp("2023-12-02"), 1, 0, 0.0, 0),
        ],
    )


def test_recency_audit_groups_tied_customers_at_one_threshold(spark, shop):
    assert_rows(
        labelling.recency_leakage_audit(spark, shop),
        [
            ("last_order", "all", 3, 2, 1, 5 / 6),
            ("last_order", "active", 2, 1, 0, 0.5),
            ("cutoff", "all", 3, 1, 1, 1 / 3),
            ("cutoff", "active", 2, 1, 0, 0.5),
        ],
    )


def test_min_max_scaling_does_not_clip(spark, shop):
    assert_rows(
        preparation.min_max_scale(spark, shop).select(
            "customer_id", "total_spend", "recency_days"
        ),
        [("A", 0.3, 0.0), ("B", 1.25, 1 / 3), ("C", 0.0, 1.0), ("D", 0.3, -1 / 12)],
    )


def test_target_encoding_is_smoothed_and_uses_global_rate_for_missing_values(
    spark, shop
):
    assert_rows(
        preparation.target_encode(spark, shop).select("customer_id", "city"),
        [("A", 23 / 36), ("B", 23 / 36), ("C", 23 / 33), ("D", 2 / 3)],
    )


def test_drift_counts_missing_values_as_a_bin(spark, shop):
    drift_df = preparation.feature_drift(spark, shop).filter(
        "feature IN ('city', 'gender')"
    )
    assert_rows(
        drift_df, [("city", 3, (1.5 / 5.5 - 0.5 / 4.5) * LN3), ("gender", 1, 0.0)]
    )


def test_roc_curve(spark, shop):
    points = [("m", 0.9, 4 / 9, 1 / 11), ("m", 0.35, 1.0, 6 / 11), ("m", 0.2, 1.0, 1.0)]
    assert_rows(evaluation.roc_curve(spark, shop), [*points, ("calm", 0.1, None, 1.0)])


def test_score_at_threshold_is_predicted_positive(spark, shop):
    assert_rows(
        evaluation.confusion_matrix(spark, shop),
        [
            ("m", 0.35, 9, 6, 0, 5, 0.6, 1.0, 0.75),
            ("m", 0.5, 4, 1, 5, 10, 0.8, 4 / 9, 4 / 7),
            *[
                ("calm", threshold, 0, 0, 0, 9, 0.0, 0.0, 0.0)
                for threshold in (0.35, 0.5)
            ],
        ],
    )


def test_campaign_budget_does_not_split_tied_scores(spark, shop):
    gains_by_budget = [
        ("m", (10, 20), (0.9, 5, 4, 0.8, 4 / 9, 16 / 9)),
        ("m", range(30, 71, 10), (0.35, 15, 9, 0.6, 1.0, 4 / 3)),
        ("m", (80, 90, 100), (0.2, 20, 9, 0.45, 1.0, 1.0)),
        ("calm", range(10, 101, 10), (0.1, 9, 0, 0.0, 0.0, 0.0)),
    ]
    expected = [
        (model, pct, *metrics)
        for model, pcts, metrics in gains_by_budget
        for pct in pcts
    ]
    assert_rows(evaluation.campaign_budget_gains(spark, shop), expected)


def test_segment_requires_ten_rows_to_be_reported(spark, shop):
    assert_rows(
        fairness.segment_support(spark, shop),
        [
            ("m", "city", "X", 10, 4, True),
            ("m", "city", "Y", 10, 5, True),
            ("m", "device_type", "Mobile", 10, 4, True),
            ("calm", "city", "", 9, 0, False),
        ],
    )


def test_fairness_gaps_break_ties_by_name_and_are_zero_for_a_single_segment(
    spark, shop
):
    x_metrics = {"pr_auc": 0.8, "precision": 0.8, "recall": 1.0, "f1": 8 / 9}
    assert_rows(
        fairness.fairness_gaps(spark, shop),
        [
            ("m", "city", "pr_auc", 2, 0.5, 0.8, 0.3, "Y"),
            ("m", "city", "precision", 2, 0.5, 0.8, 0.3, "Y"),
            ("m", "city", "recall", 2, 1.0, 1.0, 0.0, "X"),
            ("m", "city", "f1", 2, 2 / 3, 8 / 9, 2 / 9, "Y"),
            *[
                ("m", "device_type", name, 1, value, value, 0.0, "Mobile")
                for name, value in x_metrics.items()
            ],
        ],
    )


def test_city_calibration(spark, shop):
    assert_rows(
        fairness.city_calibration(spark, shop),
        [
            ("m", "X", 10, 0.55, 0.4, 0.85, 0.105),
            ("m", "Y", 10, 0.35, 0.5, 0.65, 0.2725),
        ],
    )


def test_features_are_ranked_by_their_mean_absolute_contribution(spark, shop):
    assert_rows(
        scoring.risk_drivers(spark, shop),
        [
            ("recency_days", 17 / 16 * LN3, 19 / 48 * LN3, 1),
            ("city", LN3 / 2, LN3 / 6, 2),
        ],
    )


def test_dashboard_totals_cover_active_customers_at_every_grain(spark, shop):
    a = (1, 1, 0.5, 30.0)
    b = (1, 1, 0.75, 187.5)
    d = (1, 0, EXPECTED_SCORE_D, 60 * EXPECTED_SCORE_D)
    metrics_by_group = {
        ("city_device", "Oslo", "Mobile"): [a],
        ("city_device", "Oslo", "(unknown)"): [b],
        ("city_device", "(unknown)", "Mobile"): [d],
        ("city", "Oslo", "(all)"): [a, b],
        ("city", "(unknown)", "(all)"): [d],
        ("device", "(all)", "Mobile"): [a, d],
        ("device", "(all)", "(unknown)"): [b],
        ("total", "(all)", "(all)"): [a, b, d],
    }
    expected = [
        (*group, *map(sum, zip(*metrics)))
        for group, metrics in metrics_by_group.items()
    ]
    assert_rows(scoring.risk_dashboard_totals(spark, shop), expected)


def test_campaign_export_lists_active_at_risk_customers_and_is_overwritten(
    spark, shop, tmp_path
):
    def read_campaign_rows():
        files = sorted(tmp_path.glob("campaign_list/*.csv"))
        rows = [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        return [
            (row["campaign_rank"], row["customer_id"], row["preferred_device"])
            for row in rows
        ]

    assert_rows(
        scoring.retention_campaign_list(spark, shop, output=str(tmp_path)),
        [
            ("B", 1, 0.75, 30, 250.0, "Oslo", "Toys", None),
            ("A", 2, 0.5, 10, 60.0, "Oslo", "Books", "Mobile"),
        ],
    )
    assert read_campaign_rows() == [("1", "B", ""), ("2", "A", "Mobile")]
    scoring.retention_campaign_list(spark, shop, threshold=0.6, output=str(tmp_path))
    assert read_campaign_rows() == [("1", "B", "")]


def test_monitoring_rerun_backfills_outcomes_without_duplicates(spark, shop, tmp_path):
    initial_orders = [
        row
        for row in ORDERS
        if row["order_date"] and row["order_date"] < parse_timestamp("2024-02-01")
    ]
    initial_input_dir = write_input_tables(
        spark, tmp_path / "earlier", initial_orders, []
    )
    output_dir = f"{tmp_path}/output"
    first_run_df = oversight.monitor_deployed_model(
        spark, initial_input_dir, output=output_dir
    )
    assert {row.churners for row in first_run_df.collect()} == {None}
    assert_rows(
        oversight.monitor_deployed_model(spark, shop, output=output_dir),
        [
            (
                parse_timestamp("2024-01-11"),
                2,
                2,
                2,
                (0.5 + 0.9) / 2,
                1,
                1.0,
                0.5,
                1.0,
                2 / 3,
            ),
            (
                parse_timestamp("2024-01-31"),
                2,
                1,
                0,
                (0.5 + 0.25) / 2,
                1,
                0.5,
                0.0,
                0.0,
                0.0,
            ),
            (
                parse_timestamp("2024-03-11"),
                3,
                3,
                2,
                (0.9 + 0.5 + 0.75) / 3,
                *[None] * 5,
            ),
        ],
    )
    assert spark.read.parquet(f"{output_dir}/history").count() == 7


def test_empty_input_produces_empty_reports(spark, tmp_path):
    input_dir = write_input_tables(spark, tmp_path, [], [])
    for job in (
        *(behaviour.churn_by_segment, behaviour.category_repurchase_gaps),
        *(behaviour.cohort_retention, labelling.recency_leakage_audit),
        *(
            preparation.min_max_scale,
            preparation.target_encode,
            preparation.feature_drift,
        ),
        *(
            evaluation.roc_curve,
            evaluation.confusion_matrix,
            evaluation.campaign_budget_gains,
        ),
        *(fairness.segment_support, fairness.fairness_gaps, fairness.city_calibration),
        *(scoring.risk_dashboard_totals, scoring.retention_campaign_list),
        oversight.monitor_deployed_model,
    ):
        assert job(spark, input_dir).collect() == [], job.__name__
