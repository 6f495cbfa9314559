"""Imputation, scaling and one-hot encoding, fitted on training data.

Fitted parameters are stored as a table of *terms*, one per numeric feature and one per category
seen in training. A term's model input is ``(x - center) / spread``, where ``x`` is the feature's
value or the category's 0/1 indicator, or ``fill_value`` if the feature is missing. A table scales
to any number of categories and independently fitted groups, such as folds or cities.

The built-in MLlib stages would give different results: MLlib's median is approximate and never
interpolated, its scaler uses the sample standard deviation, and it cannot impute strings.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numbers import nan_to_null
from holdfast.functions.sql_text import (
    sql_array,
    quoted,
    sql_string_array,
    text_literal,
    with_expressions,
)
from holdfast.operators.ordering import exact_quantiles, with_rank
from holdfast.operators.parameters import with_category_values, with_parameters
from holdfast.operators.reshape import count_categories, unpivot_columns
from holdfast.schema import CATEGORICAL_FEATURES, FEATURES, require_columns
from holdfast.sources.tables import write_table
from holdfast.sources.workspace import materialize

SCALINGS = ("standard", "min_max", "none")

# A feature counts as constant if its range is within this relative tolerance for rounding error.
_ROUNDING_TOLERANCE = 1e-14

_PARAMETER_COLUMNS = ("_learned", "_width", "_numeric_terms", "_commonest")


@dataclass(frozen=True)
class Preprocessor:
    """A fitted preprocessor. Features with no training values have no terms and produce null."""

    terms: DataFrame
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    by: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = FEATURES,
        *,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
        by: Sequence[str] = (),
        scaling: str = "standard",
    ) -> "Preprocessor":
        """Fit the parameters separately for each group. ``train_df`` is scanned several times.

        Features listed in ``categorical`` are one-hot encoded and all others are numeric.
        """
        require_columns(train_df, [*by, *features], "the training rows")
        if scaling not in SCALINGS:
            raise ValueError(
                f"The scaling must be one of {', '.join(SCALINGS)}, not {scaling!r}"
            )
        numeric_cols, categorical_cols = split_features_by_type(features, categorical)
        feature_order = sql_string_array([*numeric_cols, *categorical_cols])
        terms = (
            _fit_numeric_terms(train_df, by, numeric_cols, scaling)
            .unionByName(_fit_categorical_terms(train_df, by, categorical_cols))
            .withColumn(
                "feature_no", F.expr(f"array_position({feature_order}, feature)")
            )
        )
        return cls(materialize(terms), numeric_cols, categorical_cols, tuple(by))

    def save(self, path: str) -> None:
        """Write the terms table to ``<path>/terms``."""
        write_table(self.terms, f"{path}/terms")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, by: Sequence[str] = ()
    ) -> "Preprocessor":
        """Load a preprocessor written by ``save``."""
        terms = spark.read.parquet(f"{path}/terms")
        feature_types = terms.select(
            "feature_no", "feature", F.col("category").isNull()
        ).distinct()
        sorted_features = sorted(feature_types.collect())
        numeric_cols = tuple(
            name for _, name, is_numeric in sorted_features if is_numeric
        )
        categorical_cols = tuple(
            name for _, name, is_numeric in sorted_features if not is_numeric
        )
        return cls(terms, numeric_cols, categorical_cols, tuple(by))

    def of_group(self, *group_values: object) -> "Preprocessor":
        """Return the preprocessor for one group, equivalent to fitting on that group alone."""
        terms = self.terms
        for name, value in zip(self.by, group_values, strict=True):
            terms = terms.filter(F.col(name) == value).drop(name)
        return Preprocessor(materialize(terms), self.numeric, self.categorical)

    @cached_property
    def numbered_terms(self) -> DataFrame:
        """The terms with their 0-based ``position`` in the group's feature vector of size ``width``."""
        ranked_terms = with_rank(
            self.terms, self.by, [F.col("feature_no"), F.col("category")], "rank"
        )
        index_exprs = {
            "position": (F.col("rank") - 1).cast("int"),
            "width": F.col("all_rank").cast("int"),
        }
        return materialize(
            ranked_terms.withColumns(index_exprs).drop("rank", "all_rank")
        )

    def impute(self, df: DataFrame) -> DataFrame:
        """Fill missing features with the training median or most frequent category."""
        numeric_exprs = {
            name: _null_if_dropped(name, _imputed_expr(name)) for name in self.numeric
        }
        return with_expressions(self._ready(df), numeric_exprs).drop(
            *_PARAMETER_COLUMNS
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute all features and scale the numeric ones."""
        numeric_exprs = {name: _scaled_expr(name) for name in self.numeric}
        return with_expressions(self._ready(df), numeric_exprs).drop(
            *_PARAMETER_COLUMNS
        )

    def long_inputs(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return model inputs in long format, with one ``value`` per input row and feature.

        Unseen categories produce no rows.
        """
        prepared_df = with_category_values(
            self._ready(df), self.terms, self.by, self.categorical, "category"
        )
        struct_exprs = [
            f"struct({text_literal(name)}, NULL, {_scaled_expr(name)})"
            for name in self.numeric
        ]
        for name in self.categorical:
            category_col = quoted(f"_category_{name}")
            struct_exprs.append(
                f"struct({text_literal(name)}, string({category_col}), nvl2({category_col}, 1D, NULL))"
            )
        array_type = "array<struct<feature: string, category: string, value: double>>"
        long_df = prepared_df.selectExpr(
            *map(quoted, passthrough_cols),
            f"inline(CAST({sql_array(struct_exprs)} AS {array_type}))",
        )
        return long_df.filter("value IS NOT NULL")

    def encode(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return compact model inputs alongside ``passthrough_cols``, which must not be features.

        ``numbers`` holds the scaled numeric values, ``categories`` holds each categorical feature's
        one-hot index (null if unseen), and ``width`` is the size of the feature vector.
        """
        prepared_df = with_category_values(
            self._ready(df), self.numbered_terms, self.by, self.categorical, "position"
        )
        position_cols = [quoted(f"_position_{name}") for name in self.categorical]

        # One loop over the numeric features keeps generated code small enough for the JVM to compile.
        values_sql = sql_array(
            f"nanvl(double({quoted(name)}), NULL)" for name in self.numeric
        )
        scale_lambda = (
            "(x, term) -> (coalesce(x, term.fill_value) - term.center) / term.spread"
        )
        return prepared_df.selectExpr(
            *map(quoted, passthrough_cols),
            "_width AS width",
            f"zip_with({values_sql}, _numeric_terms, {scale_lambda}) AS numbers",
            f"CAST({sql_array(position_cols)} AS array<int>) AS categories",
        )

    def _ready(self, df: DataFrame) -> DataFrame:
        """Impute categorical features and add the fitted parameter columns.

        ``_learned`` maps each numeric feature to its term and each categorical feature to the term
        of its most frequent category.
        """
        parameters = self.terms.groupBy(*self.by).agg(
            F.expr("""
                map_from_entries(
                    collect_list(struct(feature, struct(category, fill_value, center, spread)))
                    FILTER (WHERE category IS NULL OR fill_value = 1)
                ) AS _learned
            """),
            F.expr("int(count(*)) AS _width"),
        )
        # Map lookups are slow, so do those needed for encoding once per group instead of per row.
        parameters = parameters.selectExpr(
            "*",
            f"transform({sql_string_array(self.numeric)}, x -> _learned[x]) AS _numeric_terms",
            f"transform({sql_string_array(self.categorical)}, x -> _learned[x].category) AS _commonest",
        )
        dtypes = dict(df.dtypes)
        categorical_exprs = {}
        for i, name in enumerate(self.categorical):
            imputed_sql = (
                f"coalesce({quoted(name)}, CAST(_commonest[{i}] AS {dtypes[name]}))"
            )
            categorical_exprs[name] = f"nvl2(_commonest[{i}], {imputed_sql}, NULL)"
        return with_expressions(
            with_parameters(df, parameters, self.by), categorical_exprs
        )


def split_features_by_type(
    features: Sequence[str], categorical: Sequence[str]
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Split the features into numeric and categorical, preserving their order."""
    numeric_cols = tuple(name for name in features if name not in categorical)
    return numeric_cols, tuple(name for name in features if name in categorical)


def _term_lookup_sql(feature: str) -> str:
    return f"_learned[{text_literal(feature)}]"


def _null_if_dropped(feature: str, value_sql: str) -> str:
    return f"nvl2({_term_lookup_sql(feature)}, {value_sql}, NULL)"


def _imputed_expr(feature: str) -> str:
    return f"coalesce(nanvl(double({quoted(feature)}), NULL), {_term_lookup_sql(feature)}.fill_value)"


def _scaled_expr(feature: str) -> str:
    return f"({_imputed_expr(feature)} - {_term_lookup_sql(feature)}.center) / {_term_lookup_sql(feature)}.spread"


def _fit_numeric_terms(
    train_df: DataFrame, by: Sequence[str], features: Sequence[str], scaling: str
) -> DataFrame:
    keys = [*by, "feature"]
    long_df = unpivot_columns(train_df, by, features, "double").withColumn(
        "value", nan_to_null(F.col("value"))
    )
    moments = long_df.groupBy(*keys).agg(
        (F.count("value") / F.count("*")).alias("present"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    medians = exact_quantiles(long_df, keys, "value", {"fill_value": 0.5})

    non_null_ratio = F.col("present")
    min_value = F.col("low")
    max_value = F.col("high")
    is_constant = max_value - min_value <= _ROUNDING_TOLERANCE * F.abs(max_value)
    if scaling == "none":
        center = F.lit(0.0)
        scale = F.lit(1.0)
        is_constant = F.lit(False)
    elif scaling == "min_max":
        center, scale = min_value, max_value - min_value
    else:
        # Derive the post-imputation moments from the original ones to avoid another scan.
        fill_offset = F.col("fill_value") - F.col("mean")
        center = F.col("mean") + (1 - non_null_ratio) * fill_offset
        scale = F.sqrt(
            non_null_ratio
            * (F.col("variance") + (1 - non_null_ratio) * fill_offset * fill_offset)
        )
    return moments.join(medians, keys).select(
        *keys,
        F.lit(None).cast("string").alias("category"),
        "fill_value",
        F.when(is_constant, min_value).otherwise(center).alias("center"),
        F.when(is_constant, 1.0).otherwise(scale).alias("spread"),
    )


def _fit_categorical_terms(
    train_df: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    keys = [*by, "feature"]
    category_counts = count_categories(train_df, by, features)
    modes = category_counts.groupBy(*keys).agg(
        F.min(F.struct(-F.col("count"), "category"))["category"].alias("category"),
        F.lit(1.0).alias("fill_value"),
    )
    return category_counts.join(modes, [*keys, "category"], "left").select(
        *keys,
        "category",
        F.zeroifnull("fill_value").alias("fill_value"),
        F.lit(0.0).alias("center"),
        F.lit(1.0).alias("spread"),
    )
