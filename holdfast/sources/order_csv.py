"""Parse order CSV files using each file's own header, and quarantine malformed lines.

Files are read as splittable text, so a large file is parsed in parallel. Multiline fields are not
supported.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from holdfast.functions.csv_fields import (
    has_unclosed_quote,
    missing_to_null,
    parse_value,
    split_fields,
)
from holdfast.functions.sql_text import sql_string_array, with_expressions
from holdfast.operators.skew import lookup_join
from holdfast.schema import ORDER_COLUMNS, ORDER_TYPES
from holdfast.sources.tables import write_table
from holdfast.sources.workspace import materialize

# A large export can be a folder ``export=<URL-encoded file name>`` of parts, each with the header.
EXPORT_FOLDER = "export"

# Maps lowercase header names to column names where the two differ.
HEADER_ALIASES = {"date": "order_date"}

# Rejection reasons and the data types whose parse failures trigger them, in order of precedence.
PARSE_ERROR_TYPES = {
    "bad_date": ("timestamp_ntz",),
    "bad_number": ("double", "bigint"),
    "bad_flag": ("boolean",),
}


def load_orders(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Load a folder of CSV files into ``<output>/orders`` and ``<output>/quarantine``."""
    lines = scan_lines(spark.read, csv_folder)
    return write_orders_and_quarantine(
        lines, f"{output}/orders", f"{output}/quarantine"
    )


def scan_lines(
    reader: DataFrameReader | DataStreamReader, csv_folder: str
) -> DataFrame:
    """Read all lines under the folder, with their source path and file split offset."""
    text_df = reader.text(csv_folder, lineSep="\n", recursiveFileLookup=True)
    return text_df.select(
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.rtrim("value", F.lit("\r")).alias("line_text"),
    )


def write_orders_and_quarantine(
    raw_lines: DataFrame, orders_path: str, quarantine_path: str
) -> DataFrame:
    """Parse the lines once, overwrite both tables and return the orders read back from storage.

    The orders are written last, so a complete orders table implies a complete quarantine table.
    """
    with _pin_file_splits(raw_lines.sparkSession):
        parsed_lines = materialize(
            parse_and_validate_lines(_extract_data_lines(raw_lines))
        )
    write_table(rejected_lines(parsed_lines), quarantine_path)
    return write_table(accepted_orders(parsed_lines), orders_path)


@contextmanager
def _pin_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file split boundaries stable across scans, even if the executor count changes."""
    config_key = "spark.sql.files.minPartitionNum"
    was_unset = spark.conf.get(config_key, None) is None
    if was_unset:
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(config_key)


def _extract_data_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the non-header lines, each with its ``line_no`` and its file's header layout.

    A split is always read in file order, so a monotonically increasing id numbers its lines. A
    per-split aggregate then provides the header and the split's line offset within the file.
    """
    split_keys = ["source_path", "split_start"]
    lines = raw_lines.withColumn("line_id", F.monotonically_increasing_id())
    header = F.when(F.col("split_start") == 0, F.col("line_text"))
    file_window = Window.partitionBy("source_path").orderBy("split_start")
    first_line_no = F.sum("lines").over(file_window) - F.col("lines") + 1
    splits = (
        lines.groupBy(*split_keys)
        .agg(
            F.count("*").alias("lines"),
            F.min("line_id").alias("first_id"),
            F.min_by(header, "line_id").alias("header"),
        )
        .withColumn("header", F.first("header").over(file_window))
        .select(
            *split_keys,
            _file_name(F.col("source_path")).alias("file_name"),
            (first_line_no - F.col("first_id")).alias("id_to_line_no"),
            parse_header_layout(F.col("header")).alias("layout"),
        )
    )
    return (
        lookup_join(lines, splits, split_keys)
        .withColumn("line_no", F.col("line_id") + F.col("id_to_line_no"))
        .filter(F.col("line_no") > 1)
        .select("file_name", "source_path", "line_no", "line_text", "layout")
    )


def _file_name(uri: Column) -> Column:
    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    path = percent_decode(uri)
    export_regex = rf"/{EXPORT_FOLDER}=([^/]*)/"
    return F.when(
        path.rlike(export_regex),
        F.url_decode(percent_decode(F.regexp_extract(path, export_regex, 1))),
    ).otherwise(F.substring_index(path, "/", -1))


def parse_header_layout(header: Column) -> Column:
    """Parse a header into ``width`` (field count) and ``places`` (order column indices).

    A column missing from the header has index -1.
    """

    def normalize_name(field: Column) -> Column:
        name = F.lower(field)
        for alias, column in HEADER_ALIASES.items():
            name = F.when(name == alias, column).otherwise(name)
        return name

    names = F.transform(split_fields(F.ltrim(header, F.lit("\ufeff"))), normalize_name)
    expected_names = F.expr(sql_string_array(ORDER_COLUMNS))
    indices = F.transform(
        expected_names, lambda name: F.array_position(names, name) - 1
    )
    return F.struct(
        F.size(names).alias("width"), indices.cast("array<int>").alias("places")
    )


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines using their header ``layout``, skipping empty lines.

    The result has the passthrough columns, the typed order columns and a rejection ``reason``,
    which is null for valid lines. Only rejected lines keep their ``line_text``.
    """
    passthrough_cols = [
        name for name in lines.columns if name not in ("layout", "line_text")
    ]
    line = F.col("line_text")
    text_exprs = {
        f"_text_{name}": f"get(_fields, get(layout.places, {index}))"
        for index, name in enumerate(ORDER_COLUMNS)
    }
    value_exprs = {
        name: parse_value(f"_text_{name}", dtype) for name, dtype in ORDER_TYPES.items()
    }

    reason = F.when(has_unclosed_quote(line), "open_quote")
    reason = reason.when(F.expr("size(_fields) <> layout.width"), "field_count")
    for error_code, data_types in PARSE_ERROR_TYPES.items():
        names = [name for name, dtype in ORDER_TYPES.items() if dtype in data_types]
        parse_failed = " OR ".join(
            f"(_text_{name} IS NOT NULL AND {name} IS NULL)" for name in names
        )
        reason = reason.when(F.expr(parse_failed), error_code)

    fields = F.transform(split_fields(line), missing_to_null)
    tokenized_lines = lines.filter(line != "").withColumn("_fields", fields)
    # explode() blocks predicate pushdown, which would duplicate the parsing in filters on reason.
    return (
        with_expressions(with_expressions(tokenized_lines, text_exprs), value_exprs)
        .withColumn("reason", F.explode(F.array(reason)))
        .withColumn("line_text", F.when(F.col("reason").isNotNull(), line))
        .selectExpr(*passthrough_cols, "line_text", "reason", *ORDER_COLUMNS)
    )


def accepted_orders(parsed_lines: DataFrame) -> DataFrame:
    """Return the typed orders that passed validation, with their source file name."""
    return parsed_lines.filter(F.col("reason").isNull()).select(
        "file_name", *ORDER_COLUMNS
    )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their source location, text and reason."""
    return parsed_lines.filter(F.col("reason").isNotNull()).drop(*ORDER_COLUMNS)
