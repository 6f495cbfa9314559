"""CSV exports archived as a table of ``file_name``, ``line_no`` and ``line_text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.skew import lookup_join
from holdfast.sources.order_csv import EXPORT_FOLDER, parse_header_layout

LINES_PER_PART = 250_000


def archived_data_lines(archive: DataFrame) -> DataFrame:
    """Return each file's non-header lines, with the ``layout`` parsed from its header."""
    layouts = (
        _extract_headers(archive)
        .withColumn("layout", parse_header_layout(F.col("header")))
        .drop("header")
    )
    lines = lookup_join(archive, layouts, ["file_name"])
    return lines.filter(F.col("line_no") > F.col("header_no")).drop("header_no")


def restore_files(
    archive: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> str:
    """Write the archived files to a new folder and return its path.

    Large files are split into parts, each repeating the header, so they can be written in parallel.
    """
    lines = archive.withColumn("part", F.floor(F.col("line_no") / lines_per_part))
    parts = lines.groupBy("file_name", "part").agg(F.min("line_no").alias("first_no"))
    repeated_headers = (
        parts.join(_extract_headers(archive), "file_name")
        .filter(F.col("first_no") > F.col("header_no"))
        .withColumnsRenamed({"header_no": "line_no", "header": "line_text"})
        .drop("first_no")
    )
    (
        lines.unionByName(repeated_headers)
        .withColumn(EXPORT_FOLDER, F.url_encode("file_name"))
        .repartition(EXPORT_FOLDER, "part")
        .sortWithinPartitions(EXPORT_FOLDER, "part", "line_no")
        .select(EXPORT_FOLDER, "part", "line_text")
        .write.partitionBy(EXPORT_FOLDER, "part")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    return folder


def _extract_headers(archive: DataFrame) -> DataFrame:
    return archive.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header"),
    )
