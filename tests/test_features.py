from datetime import date

import pytest
from pyspark.sql import functions as F

from holdfast.operators import skew
from holdfast.operators.features import (
    build_snapshot,
    build_current_features,
    build_features_as_of,
)
from holdfast.operators.labels import explain_labels
from holdfast.operators.orders import summarize_order_coverage, filter_orders_as_of
from holdfast.operators.profiling import profile_columns
from holdfast.operators.rfm import compute_rfm_scores
from holdfast.plans import behaviour, behaviour_sql, snapshots, snapshots_sql
from holdfast.plans.inputs import market_orders
from tests.builders import (
    NAN,
    parse_timestamp,
    make_order,
    make_orders_df,
    physical_plan,
    make_df,
)
from tests.comparison import assert_matches_sql, assert_rows

CUTOFF = parse_timestamp("2024-01-26")
ORDERS = [
    make_order("o1", "A", "2024-01-10", total_amount=100, age=30, device_type="Mobile"),
    make_order("o2", "A", "2024-01-26", total_amount=50, age=31, device_type="Desktop"),
    make_order("o3", "A", "2024-03-26", total_amount=999, age=31, device_type="Mobile"),
    make_order("o4", "B", "2024-01-01", total_amount=20, age=40, device_type="Tablet"),
    make_order("o5", "B", "2024-03-01 00:00:01", total_amount=20, age=40),
    make_order("o6", "C", "2023-11-27", total_amount=30, age=50, device_type=""),
    make_order("o7", "C", "2024-01-27", total_amount=30, age=50),
    make_order(None, "D", "2023-11-28", total_amount=-40, age=60, device_type="Mobile"),
    make_order("o9", "D", "2024-01-27", total_amount=40, age=60),
    make_order("o10", "E", "2024-02-10", total_amount=10, age=20),
    make_order("o11", "F", "2024-01-19 23:00", total_amount=NAN, age=NAN),
    make_order("o11", "F", "2024-01-19 23:00"),
    make_order("o12", None, "2024-01-05", total_amount=70),
    make_order("o13", "F", None, total_amount=5),
]


@pytest.fixture(params=["ordinary", "busy"])
def either_route(request, monkeypatch):
    if request.param == "busy":
        monkeypatch.setattr(skew, "BUSY_KEY_ROWS", 0)


def test_snapshot_at_cutoff_and_horizon_boundaries(spark, either_route):
    feature_cols = [
        "orders_count",
        "total_spend",
        "avg_order_value",
        "age",
        "preferred_device",
    ]
    snapshot = build_snapshot(make_orders_df(spark, ORDERS))
    assert_rows(
        snapshot.select("customer_id", *feature_cols, "recency_days", "churn"),
        [
            ("A", 2, 150.0, 75.0, 30.5, "Desktop", 0, 0),
            ("B", 1, 20.0, 20.0, 40.0, "Tablet", 25, 1),
            ("C", 1, 30.0, 30.0, 50.0, "", 60, 1),
            ("D", 0, -40.0, -40.0, 60.0, "Mobile", 59, 0),
            ("F", 1, 0.0, None, None, None, 6, 1),
        ],
    )


def test_cutoff_anchored_horizon_labels_late_repurchases_as_retained(spark):
    snapshot = build_snapshot(make_orders_df(spark, ORDERS), anchor="cutoff")
    assert_rows(snapshot.filter("churn = 1").select("customer_id"), [("F",)])


def test_future_order_count_includes_duplicates(spark):
    labels = explain_labels(make_orders_df(spark, [*ORDERS, ORDERS[2]]), CUTOFF)
    counts = labels.select("customer_id", "future_orders")
    assert_rows(counts, [("A", 2), ("B", 0), ("C", 0), ("D", 1), ("F", 0)])


def test_coverage_summary_counts_every_order(spark):
    expected = (parse_timestamp("2024-03-26"), CUTOFF, 1, 1, 7, 5, 5, 1)
    assert_rows(summarize_order_coverage(make_orders_df(spark, ORDERS)), [expected])


def test_null_order_dates_yield_empty_snapshot(spark):
    orders = make_orders_df(spark, [make_order("o1", "A", None)])
    assert build_snapshot(orders).isEmpty()
    assert_rows(summarize_order_coverage(orders), [(None, None, 1, 0, 0, 0, 0, 0)])


def test_orders_after_cutoff_do_not_leak_into_features(spark, small_data):
    orders = market_orders(spark, small_data)
    cutoff = parse_timestamp("2023-09-01")
    assert_rows(
        build_snapshot(orders, cutoff=cutoff).drop("churn"),
        build_snapshot(filter_orders_as_of(orders, cutoff), cutoff=cutoff).drop(
            "churn"
        ),
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="orders: age, city"):
        build_snapshot(make_orders_df(spark, ORDERS).drop("age", "city"))


def test_accepts_numeric_ids_date_type_and_decimal_amounts(spark):
    column_overrides = {
        "Customer_ID": F.lit(7),
        "order_date": F.lit(date(2024, 3, 10)),
        "total_amount": F.lit("1.25").cast("decimal(9,2)"),
    }
    features = build_current_features(
        make_orders_df(spark, ORDERS[:3]).withColumns(column_overrides)
    )
    assert_rows(
        features.select("customer_id", "total_spend", "recency_days"), [(7, 3.75, 0)]
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (snapshots.periodic_snapshots, snapshots_sql.PERIODIC_SNAPSHOTS),
        (behaviour.customer_order_gaps, behaviour_sql.CUSTOMER_ORDER_GAPS),
        (behaviour.category_repurchase_gaps, behaviour_sql.CATEGORY_REPURCHASE_GAPS),
    ],
    ids=["snapshots", "customer gaps", "category gaps"],
)
def test_hot_key_results_match_reference_sql(spark, small_data, monkeypatch, job, sql):
    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", 15)
    assert_matches_sql(job(spark, small_data), sql, small_data)


def test_customer_at_hot_key_threshold_avoids_per_row_collect_set(spark):
    order_count = skew.BUSY_KEY_ROWS
    orders = spark.range(order_count).selectExpr(
        "string(id) AS order_id",
        "'A' AS customer_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS order_date",
    )
    customers = build_features_as_of(orders, [CUTOFF], features=["orders_count"])
    assert_rows(
        customers.select("orders_count", "next_order_date"), [(order_count, None)]
    )
    assert "collect_" not in physical_plan(customers)


def test_snapshot_shuffles_orders_once(spark, small_data):
    plan = physical_plan(build_snapshot(market_orders(spark, small_data)))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_hot_keys_add_one_extra_orders_scan(
    spark, small_data, monkeypatch, stored_plans
):
    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", 15)
    plan = physical_plan(build_snapshot(market_orders(spark, small_data)))
    assert "Union" in plan and "".join([*stored_plans, plan]).count("FileScan") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, capsys):
    snapshots.customer_profile(spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(order_date" in plan and "total_amount" not in plan


def test_rerun_overwrites_only_requested_cutoffs(spark, tmp_path):
    december = parse_timestamp("2023-12-01")
    february = parse_timestamp("2024-02-01")
    march = parse_timestamp("2024-03-01 12:30")
    orders = make_orders_df(spark, ORDERS)
    path = str(tmp_path)
    snapshots.store_periodic_snapshots(orders, [december, february, march], path)
    customer_e_orders = orders.filter("customer_id = 'E'")
    stored = snapshots.store_periodic_snapshots(
        customer_e_orders, [february, march], path
    )
    assert_rows(
        stored.select("cutoff", "customer_id", "churn"),
        [(december, "C", 1), (december, "D", 0), (march, "E", None)],
    )


def test_rfm_scores_ties_equally_and_rounds_half_away_from_zero(spark):
    amounts = {"A": -0.125, "B": 0.125, "C": 0.13, "D": NAN, "E": 9}
    rows = [
        make_order(customer, customer, "2024-01-01", total_amount=amount)
        for customer, amount in amounts.items()
    ]
    rfm_scores = compute_rfm_scores(make_orders_df(spark, rows), CUTOFF)
    assert_rows(
        rfm_scores.select("customer_id", "spend_cents", "m_score", "r_score"),
        [
            ("A", -13, 1, 1),
            ("B", 13, 3, 1),
            ("C", 13, 3, 1),
            ("D", 0, 2, 1),
            ("E", 900, 5, 1),
        ],
    )


def test_profile_treats_nan_as_missing_and_signed_zeros_as_equal(spark):
    df = make_df(
        spark,
        "x double, text string",
        [(0.0, ""), (-0.0, " "), (NAN, None), (None, "")],
    )
    assert_rows(profile_columns(df), [("x", 4, 2, 0.5, 1), ("text", 4, 1, 0.25, 2)])
    assert_rows(
        profile_columns(df.limit(0)), [("x", 0, 0, 0.0, 0), ("text", 0, 0, 0.0, 0)]
    )
