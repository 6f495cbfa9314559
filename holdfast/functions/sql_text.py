"""Helpers for building wide projections as SQL strings.

Every ``Column`` operation is a round trip to the JVM. When an expression is repeated for twenty
columns, passing it as a SQL string builds the same plan in a fraction of the time.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array(expressions: Iterable[str]) -> str:
    """Build a SQL array from the expressions."""
    return f"array({', '.join(expressions)})"


def sql_string_array(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return sql_array(map(text_literal, values))


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, like ``withColumns``."""
    columns = {name: quoted(name) for name in df.columns}
    columns |= {
        name: f"{expression} AS {quoted(name)}"
        for name, expression in expressions.items()
    }
    return df.selectExpr(*columns.values())
