import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.models.backtest import backtest
from holdfast.models.explanations import top_reasons
from holdfast.models.linear import LinearModel
from holdfast.models.linear_training import fit_logistic, fit_logistic_per_group
from holdfast.operators.features import build_periodic_snapshots, build_current_features
from holdfast.plans.inputs import market_orders, load_split_customers
from tests import brute_force
from tests.builders import parse_timestamp, make_order, make_orders_df, make_df
from tests.comparison import assert_rows

TERMS_SCHEMA = """
    feature string, category string, fill_value double, center double, spread double, weight double
"""


def to_pandas_by_customer(rows):
    return rows.toPandas().set_index("customer_id").sort_index()


@pytest.fixture(scope="module")
def snapshot(spark, medium_data):
    return to_pandas_by_customer(load_split_customers(spark, medium_data))


def test_every_kind_of_stored_term_is_applied(spark):
    terms = [
        ("intercept", None, 0.0, 0.5, 2.0, 4.0),
        ("age", None, 30.0, 20.0, 0.0, 0.1),
        ("city", "P", 1.0, 0.25, 0.5, 1.0),
        ("city", "P", 0.0, 0.0, 1.0, 3.0),
        ("city", None, 1.0, 0.0, 1.0, 7.0),
        ("is_returning", "false", 0.0, 0.0, 1.0, -1.0),
        ("shoe's size", None, 3.0, 1.0, 1.0, 0.5),
    ]
    rows = [
        make_order(
            "1", "known", "2024-01-01", age=25, city="P", is_returning_customer=False
        ),
        make_order("2", "missing", "2024-01-01"),
        make_order("3", "extreme", "2024-01-01", age=-1e6, city="p"),
    ]
    model = LinearModel(make_df(spark, TERMS_SCHEMA, terms))
    customers = build_current_features(make_orders_df(spark, rows))
    assert_rows(
        model.score(customers).select("customer_id", "log_odds", "score"),
        [
            ("known", 6.0, 1 / (1 + math.exp(-6))),
            ("missing", 11.5, 1 / (1 + math.exp(-11.5))),
            ("extreme", -100_000.5, 0.0),
        ],
    )
    reasons = top_reasons(model, customers).where("customer_id = 'known'")
    assert_rows(
        reasons.select("reason_rank", "feature"),
        [(1, "age"), (2, "city"), (3, "shoe's size")],
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"objectives.MAX_REWEIGHTED_WIDTH": 0},
        {"objectives.MAX_REWEIGHTINGS": 2},
        {"linear_training.MAX_SEPARATE_MODELS": 1},
        {
            "linear_training.MAX_SEPARATE_MODELS": 1,
            "linear_training.JOINT_COEFFICIENTS": 30,
        },
    ],
    ids=["separate", "wide", "not converging", "joint", "beyond one joint fit"],
)
def test_every_way_to_fit_groups_is_exact_even_with_empty_features(
    customers, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(f"holdfast.models.{name}", limit)
    in_train = F.col("split") == "train"
    odd = customers.withColumns(
        {name: F.when(in_train, F.col(name)) for name in ("age", "gender")}
    )
    scored = to_pandas_by_customer(
        fit_logistic_per_group(odd, ["split"], [0.1]).score(
            odd.withColumn("c_value", F.lit(0.1))
        )
    )
    for _, part in scored.groupby("split"):
        assert (
            np.abs(part.score - brute_force.logistic_scores(part, part, 0.1)).max()
            < 0.002
        )


def test_a_backtest_without_old_enough_outcomes_is_empty(spark, small_data):
    one_month = build_periodic_snapshots(
        market_orders(spark, small_data), [parse_timestamp("2023-06-01")]
    )
    assert backtest(one_month).isEmpty()


def test_training_without_customers_fails_clearly(customers):
    with pytest.raises(ValueError, match="no customers"):
        fit_logistic(customers.limit(0))
