"""Check that streaming results are independent of micro-batch boundaries and restarts."""

import math
import os
import time

import pandas as pd

from holdfast.models.linear import LinearModel
from holdfast.schema import ORDER_COLUMNS, ORDER_SCHEMA, UPDATE_SCHEMA
from holdfast.streaming import batches, customers, intake, monitoring
from holdfast.streaming.alerts import ChurnAlerts
from holdfast.streaming.batches import replay, start
from tests.brute_force import parse_archive
from tests.builders import (
    MODEL_SCHEMA,
    NAN,
    parse_timestamp,
    make_order,
    make_orders_df,
    make_df,
    make_update,
)
from tests.comparison import assert_rows, corrupt_other_buckets


def append_to_file_stream(spark, base_dir, schema, rows):
    """Append one Parquet file to the landing directory and return a stream over that directory."""
    make_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(
        f"{base_dir}/landing"
    )
    return spark.readStream.schema(schema).parquet(f"{base_dir}/landing")


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for path in (checkpoint_dir / "commits").glob(f"*{last_batch_id}*"):
        path.unlink()


def test_replay_delivers_all_rows_across_multiple_batches(spark, tmp_path):
    batch_sizes = []
    stream = replay(spark.range(300))
    start(
        stream, lambda batch, _: batch_sizes.append(batch.count()), str(tmp_path)
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 300


def test_csv_ingest_matches_reference_parser(spark, small_data):
    accepted, rejected = parse_archive(small_data)
    orders_by_file = pd.DataFrame(
        accepted, columns=["file_name", *ORDER_COLUMNS]
    ).groupby("file_name")
    expected = [
        (
            file_name,
            len(orders),
            sum(line[0] == file_name for line in rejected),
            orders.customer_id.nunique(),
            orders.total_amount.sum(),
            orders.order_date.min().to_pydatetime(),
            orders.order_date.max().to_pydatetime(),
        )
        for file_name, orders in orders_by_file
    ]
    assert_rows(intake.stream_order_csv_ingest(spark, small_data), expected)


def test_csv_ingest_is_idempotent_on_batch_replay(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text("Customer_ID,Total_Amount\nA,1\nA,1\nB,?\n")
    intake.start_csv_ingest(spark, str(landing_dir), str(tmp_path)).awaitTermination()
    delete_last_commit(tmp_path / "checkpoint")
    (landing_dir / "b.csv").write_text("Date\nnever\n")
    intake.start_csv_ingest(spark, str(landing_dir), str(tmp_path)).awaitTermination()
    assert_rows(
        intake.ingested_files(spark, str(tmp_path)),
        [("a.csv", 2, 1, 1, 2.0, None, None), ("b.csv", 0, 1, 0, 0.0, None, None)],
    )


def test_file_with_old_mtime_is_ingested_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_name, age_days in [("a.csv", 0), ("old.csv", 365), ("c.csv", 0)]:
        (landing_dir / file_name).write_text("Customer_ID,Total_Amount\nA,1\n")
        os.utime(landing_dir / file_name, (time.time() - 86_400 * age_days,) * 2)
        intake.start_csv_ingest(
            spark, str(landing_dir), str(tmp_path)
        ).awaitTermination()
    ingested = intake.ingested_files(spark, str(tmp_path)).select(
        "file_name", "accepted"
    )
    assert_rows(ingested, [("a.csv", 1), ("old.csv", 1), ("c.csv", 1)])


def test_risk_scoring_counts_orders_exactly_once_across_restarts(spark, tmp_path):
    model = LinearModel(
        make_df(spark, MODEL_SCHEMA, [("total_spend", None, 0, 20, 10, math.log(3))])
    )
    steps = [
        ("2024-02-01", (0.25, 0)),
        ("2020-01-01", (0.5, 1)),
        ("2024-01-01", (0.75, 1)),
    ]
    for order_date, expected in steps:
        stream = append_to_file_stream(
            spark,
            tmp_path,
            ORDER_SCHEMA,
            [make_order("o", "A", order_date, total_amount=10)],
        )
        customers.start_risk_scoring(stream, model, str(tmp_path)).awaitTermination()
        stored = customers.customers_table(spark, str(tmp_path)).read()
        assert_rows(stored, [("A", parse_timestamp("2024-02-01"), *expected)])
        delete_last_commit(tmp_path / "checkpoint")


def test_upsert_ignores_late_arriving_stale_version(spark, tmp_path):
    null_key_update = make_update(5, "2024-03-28", make_order(None, "A", None))
    first_batch = [
        make_update(1, "2024-03-29", make_order("o1", "new", None)),
        null_key_update,
    ]
    second_batch = [
        make_update(2, "2024-03-27", make_order("o1", "old", None)),
        null_key_update,
    ]
    for batch in (
        first_batch,
        [*second_batch, make_update(3, "2020-01-01", make_order("o2", None, None))],
    ):
        stream = append_to_file_stream(spark, tmp_path, UPDATE_SCHEMA, batch)
        for query in intake.start_order_upserts(stream, str(tmp_path)):
            query.awaitTermination()
        delete_last_commit(tmp_path / "checkpoint" / "orders")
    stored = intake.latest_orders_table(spark, str(tmp_path)).read()
    assert_rows(stored.select("order_id", "customer_id"), [("o1", "new"), ("o2", None)])
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1


def test_cross_batch_duplicate_is_deduplicated_only_in_order_count(spark, tmp_path):
    duplicate = make_order(
        "o1", "A", "2024-02-01", total_amount=10, device_type="Tablet"
    )
    first_batch = [
        duplicate,
        make_order(None, "B", "2024-01-01", total_amount=NAN),
        make_order("o9", "A", None),
    ]
    second_batch = [
        duplicate,
        make_order("o2", "A", "2020-01-01", total_amount=40, device_type="Mobile"),
    ]
    for batch in (first_batch, second_batch):
        stream = append_to_file_stream(spark, tmp_path, ORDER_SCHEMA, batch)
        customers.start_feature_updates(stream, str(tmp_path)).awaitTermination()
        delete_last_commit(tmp_path / "checkpoint")
    assert_rows(
        customers.customers_table(spark, str(tmp_path)).read(),
        [
            ("A", 2, 60.0, 20.0, None, "Tablet", parse_timestamp("2024-02-01")),
            ("B", 0, 0.0, None, None, None, parse_timestamp("2024-01-01")),
        ],
    )


def test_alert_is_raised_closed_and_retracted(spark, tmp_path):
    inactivity_period = (
        "A",
        parse_timestamp("2024-01-01"),
        parse_timestamp("2024-03-01"),
    )
    steps = [
        (
            [
                make_order("1", "A", "2024-01-01"),
                make_order("2", None, "2024-02-29 23:59:59"),
            ],
            [],
        ),
        (
            [make_order("3", None, "2024-03-01"), make_order("4", "A", None)],
            [(*inactivity_period, None)],
        ),
        (
            [make_order("5", "A", "2024-04-01")],
            [(*inactivity_period, parse_timestamp("2024-04-01"))],
        ),
        ([make_order("6", "A", "2024-03-01")], []),
    ]
    for batch, expected in steps:
        alerts = ChurnAlerts(spark, str(tmp_path))
        alerts.start(
            append_to_file_stream(spark, tmp_path, ORDER_SCHEMA, batch)
        ).awaitTermination()
        assert_rows(alerts.read(), expected)
        delete_last_commit(tmp_path / "checkpoint")


def test_incremental_alert_update_touches_only_batch_and_due_customers(spark, tmp_path):
    churned_orders = [make_order(None, f"C{i}", "2023-01-01") for i in range(100)]
    active_orders = [
        make_order(None, "due", "2024-01-01"),
        make_order(None, "later", "2024-02-20"),
    ]
    alerts = ChurnAlerts(spark, str(tmp_path))
    alerts.apply(
        make_orders_df(
            spark,
            [*churned_orders, *active_orders, make_order(None, "back", "2023-01-01")],
        ),
        0,
    )
    corrupt_other_buckets(tmp_path / "periods", {"due", "back"})
    corrupt_other_buckets(tmp_path / "waiting", {"due"})

    alerts.apply(make_orders_df(spark, [make_order(None, "back", "2024-03-05")]), 1)
    changes = spark.read.parquet(f"{tmp_path}/alerts/0000000001-changes")
    assert {row.customer_id for row in changes.collect()} == {"due", "back"}
    assert alerts.read().count() == 102
    assert_rows(
        alerts.read()
        .where("customer_id NOT LIKE 'C%'")
        .select("customer_id", "returned_at"),
        [("due", None), ("back", parse_timestamp("2024-03-05"))],
    )


def test_segment_is_reported_once_it_reaches_min_support(spark, tmp_path):
    schema = (
        "model_name string, churn int, score double, device_type string, city string"
    )
    steps = [
        ([("m", 1, 0.35, "", None)] * 9 + [("m", 1, NAN, "", None)], []),
        (
            [("m", 1, 0.34, "", None)],
            [("m", "device_type", "", 10, 9, 0, 1, 1.0, 0.9, 18 / 19)],
        ),
    ]
    for batch, expected in steps:
        stream = append_to_file_stream(spark, tmp_path, schema, batch)
        monitoring.start_segment_monitor(stream, str(tmp_path)).awaitTermination()
        assert_rows(
            monitoring.segment_metrics_table(spark, str(tmp_path)).read(), expected
        )
        delete_last_commit(tmp_path / "checkpoint")


def test_multi_file_input_is_scored_without_staging_copy(spark, tmp_path, monkeypatch):
    for day in (1, 2, 3):
        order_date = f"2024-01-0{day}"
        rows = [
            make_order(f"a{day}", "A", order_date),
            make_order("b", "B", order_date),
            make_order(None, "C", order_date),
        ]
        writer = make_orders_df(spark, rows).coalesce(1).write.mode("append")
        writer.parquet(f"{tmp_path}/market_orders.parquet")
    model_df = make_df(
        spark, MODEL_SCHEMA, [("orders_count", None, 0, 1, 1, math.log(3))]
    )
    model_df.write.parquet(f"{tmp_path}/deployed_model.parquet")
    monkeypatch.delattr(batches, "fresh_folder")
    monkeypatch.setattr(customers, "result_folder", lambda *_: str(tmp_path))

    last_order_date = parse_timestamp("2024-01-03")
    assert_rows(
        customers.stream_risk_scores(spark, str(tmp_path)),
        [
            ("A", last_order_date, 0.9, 1),
            ("B", last_order_date, 0.5, 1),
            ("C", last_order_date, 0.25, 0),
        ],
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 3


def test_hot_key_orders_are_pre_aggregated_before_shuffle(spark):
    orders = spark.range(0, 4_000, numPartitions=4).selectExpr("'guest' AS customer_id")
    partial_counts = customers._partition_counts_by_customer(orders)
    assert_rows(partial_counts, [("guest", 1_000)] * 4)
    assert partial_counts.selectExpr("spark_partition_id()").distinct().count() == 1
