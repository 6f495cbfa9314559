"""Helpers for comparing rows, ignoring row order and allowing for floating-point error."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_duckdb_query(sql, data_dir)
    assert result_df.columns == columns
    assert_rows(result_df, rows)


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert rows_match, f"{row} is not {expected_row}"


def corrupt_other_buckets(table_dir: Path, customer_ids: set[str]) -> None:
    """Corrupt the row data in partitions with none of these customers, leaving footers intact."""
    files = list(table_dir.rglob("*.parquet"))
    customer_ids_by_file = {
        file: pq.read_table(file)["customer_id"].to_pylist() for file in files
    }
    required_partitions = {
        file.parent
        for file in files
        if customer_ids.intersection(customer_ids_by_file[file])
    }
    files_to_corrupt = [
        file for file in files if file.parent not in required_partitions
    ]
    assert len(files_to_corrupt) >= len(files) / 2
    for file in files_to_corrupt:
        content = file.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        file.write_bytes(footer.rjust(len(content), b"\xff"))
        file.with_name(f".{file.name}.crc").unlink()


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        floats = [value for value in row if isinstance(value, float)]
        return non_float_keys, [
            math.inf if math.isnan(value) else float(f"{value:.9g}") for value in floats
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        both_nan = math.isnan(value) and math.isnan(expected)
        return both_nan or math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-10)
    return value == expected
