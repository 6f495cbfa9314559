"""Strict parsing of CSV lines and values.

Spark's CSV reader assumes one column order for all files and silently accepts unclosed quotes,
padded numbers and partial dates. These expressions detect such malformed lines instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.sql_text import text_literal

# Strings treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Regex that a value must match before it is cast to each type.
VALUE_FORMATS = {
    "timestamp_ntz": r"(?!0000)\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2})?",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "bigint": r"[+-]?\d++",
    "boolean": r"(?i:true|false)",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'


def has_unclosed_quote(line: Column) -> Column:
    """Return whether any field starts with a quote that is never closed."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, removing quotes but preserving whitespace."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
    content = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(content, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def missing_to_null(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def parse_value(expr: str, data_type: str) -> str:
    """Build SQL that casts a string expression to ``data_type``, or to null if it is invalid."""
    if data_type == "string":
        return expr
    pattern = text_literal(rf"\A{VALUE_FORMATS[data_type]}\z")
    return f"if({expr} RLIKE {pattern}, try_cast({expr} AS {data_type}), NULL)"
