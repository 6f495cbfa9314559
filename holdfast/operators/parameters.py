"""Join tables of fitted parameters to the rows they apply to."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql_text import quoted, text_literal
from holdfast.operators.skew import fits_broadcast, lookup_join
from holdfast.sources.workspace import materialize


def with_parameters(
    df: DataFrame, parameters: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join a parameter table with one row per group; unmatched groups get nulls.

    If ``by`` is empty, the table's single row is collected and its values are added as literals.
    """
    if by:
        return lookup_join(df, parameters, by, "left")
    json_rows = parameters.selectExpr("to_json(struct(*))").take(1)
    values = F.from_json(
        F.lit(json_rows[0][0] if json_rows else "{}"), parameters.schema
    )
    return df.withColumns({name: values[name] for name in parameters.columns})


def with_category_values(
    df: DataFrame,
    lookup_df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    column: str,
) -> DataFrame:
    """Add ``_<column>_<feature>`` for each categorical feature; unknown categories get null.

    ``lookup_df`` has one row per group, ``feature`` and ``category``. It is joined rather than
    collected to support features of any cardinality. A shuffle join is used only for features
    with too many categories to broadcast.
    """
    # All features use the same ``_term`` join key so that their joins can reuse one broadcast.
    lookup_keys = [f"_{name}" for name in by]
    group_conditions = [
        f"{quoted(name)} = {quoted(key)}" for name, key in zip(by, lookup_keys)
    ]
    lookup_df = materialize(lookup_df)
    for feature in features:
        feature_lookup = (
            lookup_df
            if fits_broadcast(lookup_df)
            else materialize(lookup_df.filter(lookup_df.feature == feature))
        )
        term_sql = f"{text_literal(f'{feature}=')} || string({quoted(feature)})"
        value_sql = f"{column} AS {quoted(f'_{column}_{feature}')}"
        term_values = feature_lookup.selectExpr(
            *by, "feature || '=' || category AS _term", value_sql
        )
        if fits_broadcast(feature_lookup) or df.isStreaming:
            renamed_df = term_values.toDF(*lookup_keys, *term_values.columns[-2:])
            join_condition = F.expr(
                " AND ".join([*group_conditions, f"_term = {term_sql}"])
            )
            df = df.join(
                (
                    F.broadcast(renamed_df)
                    if fits_broadcast(feature_lookup)
                    else renamed_df
                ),
                join_condition,
                "left",
            )
        else:
            keyed_df = df.withColumn("_term", F.expr(term_sql))
            df = lookup_join(keyed_df, term_values, [*by, "_term"], "left")
        df = df.drop(*lookup_keys, "_term")
    return df
