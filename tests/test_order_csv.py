import random

from holdfast.plans.ingestion import load_order_csv, quarantine_order_csv
from holdfast.sources.line_archive import archived_data_lines, restore_files
from holdfast.sources.order_csv import (
    accepted_orders,
    parse_and_validate_lines,
    load_orders,
    rejected_lines,
)
from tests.brute_force import parse_archive, parse_order_line
from tests.builders import parse_timestamp, make_df
from tests.comparison import assert_rows

ARCHIVE_SCHEMA = "file_name string, line_no bigint, line_text string"
HEADER = 'CITY,"Date",Note,Quantity,Total_Amount,is_returning_customer'

# Synthetic CSV lines, most deliberately malformed, mapped to their rejection reason (None if valid).
LINES = {
    '"Baby, ""K""",2024-02-29,x,+3,1.5e2,TRUE': None,
    ' padded ,2024-03-10 02:30:00,"' + 'a,""' * 20_000 + '",-0,.5,false': None,
    '27" screen,"NA",,None,"nan",': None,
    'a,2024-01-01,"never closed,1,1,true': "open_quote",
    'a,2024-01-01,x,1,1,"true""': "open_quote",
    "a,yesterday,x,1,1": "field_count",
    "a,2024-01-01,x,1,1,true,": "field_count",
    " ": "field_count",
    "a,2023-02-29,x,two,1,maybe": "bad_date",
    "a,2024-01-01 24:00:00,x,1,1,true": "bad_date",
    "a,2024-01-01 23:59:60,x,1,1,true": "bad_date",
    "a,2024-1-1,x,1,1,true": "bad_date",
    HEADER: "bad_date",
    "a,,x,1.0,1,maybe": "bad_number",
    "a,,x,9223372036854775808,1,true": "bad_number",
    "a,,x, 1,1,true": "bad_number",
    "a,,x,1,Infinity,true": "bad_number",
    "a,,x,1,1d,true": "bad_number",
    "a,,x,1,1,yes": "bad_flag",
}


def make_archive_df(spark, lines, file_name="export.csv", first=1):
    return make_df(
        spark,
        ARCHIVE_SCHEMA,
        [(file_name, line_no, text) for line_no, text in enumerate(lines, first)],
    )


def test_rejection_reason_is_first_failed_check(spark):
    validated = parse_and_validate_lines(
        archived_data_lines(make_archive_df(spark, [HEADER, "", *LINES], first=7))
    )
    assert_rows(
        rejected_lines(validated).select("line_text", "reason"),
        [(line, reason) for line, reason in LINES.items() if reason],
    )
    assert_rows(
        accepted_orders(validated).select(
            "city", "order_date", "quantity", "total_amount", "age"
        ),
        [
            ('Baby, "K"', parse_timestamp("2024-02-29"), 3, 150.0, None),
            (" padded ", parse_timestamp("2024-03-10 02:30"), 0, 0.5, None),
            ('27" screen', None, None, None, None),
        ],
    )


def test_quote_handling_matches_standard_library(spark):
    # Fuzz the parser with random synthetic lines dominated by quotes and commas.
    rng, header = random.Random(3), "city,gender,age"
    lines = [
        "".join(rng.choices('"",,a1 \\', k=rng.randint(1, 9))) for _ in range(3000)
    ]
    expected = [parse_order_line(header, line) for line in lines]
    validated = parse_and_validate_lines(
        archived_data_lines(make_archive_df(spark, [header, *lines]))
    )
    assert_rows(
        accepted_orders(validated).drop("file_name"),
        [row for row in expected if isinstance(row, tuple)],
    )
    assert_rows(
        rejected_lines(validated).select("line_text", "reason"),
        [
            (line, reason)
            for line, reason in zip(lines, expected)
            if isinstance(reason, str)
        ],
    )


def test_preserves_header_and_line_numbers_across_input_splits(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    lines = [
        f"o{line_no},{'?' if line_no % 97 == 0 else line_no}"
        for line_no in range(2, 1000)
    ]
    (input_dir / "a b+c.csv").write_bytes(
        "\r\n".join(["\ufeffOrder_ID,Age", *lines]).encode()
    )
    (input_dir / "other.csv").write_text("age,order_id\n\n5,p\n")
    (input_dir / "header only.csv").write_text("age,order_id\n")
    (input_dir / "empty.csv").write_text("")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)

    loaded = load_orders(session, str(input_dir), str(tmp_path))
    valid_rows = [
        ("a b+c.csv", f"o{line_no}", float(line_no))
        for line_no in range(2, 1000)
        if line_no % 97
    ]
    assert_rows(
        loaded.select("file_name", "order_id", "age"),
        [*valid_rows, ("other.csv", "p", 5.0)],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("line_no", "line_text"),
        [(line_no, f"o{line_no},?") for line_no in range(97, 1000, 97)],
    )


def test_restored_part_files_load_with_original_file_name(spark, tmp_path):
    file_name = "_2024/ürün 100%+*.csv"
    order_ids = [f"o\r{i}" for i in range(25)]
    input_dir = restore_files(
        make_archive_df(spark, ["order_id", *order_ids], file_name),
        f"{tmp_path}/in",
        10,
    )
    assert len(list((tmp_path / "in").rglob("part-*"))) == 3
    loaded = load_orders(spark, input_dir, str(tmp_path))
    assert_rows(
        loaded.select("file_name", "order_id"),
        [(file_name, order_id) for order_id in order_ids],
    )


def test_every_archived_line_is_loaded_or_quarantined_once(
    spark, medium_data, tmp_path
):
    accepted, rejected = parse_archive(medium_data)
    load_order_csv(spark, medium_data, output=str(tmp_path))
    assert_rows(load_order_csv(spark, medium_data, output=str(tmp_path)), accepted)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("source_path"), rejected
    )
    assert_rows(quarantine_order_csv(spark, medium_data), rejected)
