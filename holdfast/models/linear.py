"""A linear model stored as a table of terms and scored with Spark SQL expressions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numbers import sigmoid
from holdfast.functions.sql_text import (
    sql_array,
    quoted,
    sql_string_array,
    text_literal,
)
from holdfast.models.recipe import Recipe
from holdfast.operators.parameters import with_category_values, with_parameters
from holdfast.operators.preprocessing import split_features_by_type
from holdfast.schema import require_columns
from holdfast.sources.tables import collect_config_rows, write_table
from holdfast.sources.workspace import materialize

INTERCEPT = "intercept"
TERM_COLUMNS = ("feature", "category", "fill_value", "center", "spread", "weight")


@dataclass(frozen=True)
class LinearModel:
    """A linear model and its preprocessing: each term adds ``weight * (x - center) / spread``.

    ``x`` is 1 for the intercept, the value of a numeric feature, or the 0/1 indicator of the
    term's category. It defaults to ``fill_value`` if the feature is missing or not in the recipe.
    A ``spread`` of 0 is treated as 1. If ``by`` is set, the table holds one model per group.
    """

    terms: DataFrame
    by: tuple[str, ...] = ()
    recipe: Recipe = Recipe()

    def __post_init__(self) -> None:
        require_columns(self.terms, [*self.by, *TERM_COLUMNS], "the model")

    def save(self, path: str) -> None:
        """Write the terms table under ``path``."""
        write_table(self.terms, f"{path}/terms")

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        by: tuple[str, ...] = (),
        recipe: Recipe = Recipe(),
    ) -> "LinearModel":
        """Load a model written by ``save``."""
        return cls(spark.read.parquet(f"{path}/terms"), by, recipe)

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``score``, the churn probability. Supports streaming DataFrames."""
        return self.score_with_effects(customers).drop("effects")

    def score_with_effects(self, customers: DataFrame) -> DataFrame:
        """Score customers and add ``effects``, each feature's additive effect on the log-odds."""
        terms = self._expanded_terms()
        features = self.recipe.features
        _, categorical = split_features_by_type(features, self.recipe.categorical)
        slopes = terms.groupBy(*self.by, "feature", "category").agg(
            F.sum("slope").alias("slope")
        )
        with_slopes = with_category_values(
            customers, slopes, self.by, categorical, "slope"
        )
        inputs_sql = sql_array(
            (
                f"nvl2({quoted(name)}, coalesce({quoted(f'_slope_{name}')}, 0), NULL)"
                if name in categorical
                else f"nanvl(double({quoted(name)}), NULL)"
            )
            for name in features
        )
        effect_sql = (
            "(x, line) -> coalesce(line.at_zero + line.slope * x, line.if_missing, 0)"
        )
        log_odds_sql = "aggregate(effects, coalesce(_constant, 0), (total, effect) -> total + effect)"
        return (
            with_parameters(with_slopes, self._lines(terms), self.by)
            .selectExpr("*", f"zip_with({inputs_sql}, _lines, {effect_sql}) AS effects")
            .selectExpr(
                *map(quoted, customers.columns),
                "effects",
                f"{log_odds_sql} AS log_odds",
            )
            .withColumn("score", sigmoid(F.col("log_odds")))
        )

    def contributions(self, customers: DataFrame) -> DataFrame:
        """Score customers and add ``contributions``, the Shapley value of each feature with terms.

        Each value is the feature's effect on the log-odds minus its mean effect over ``customers``.
        """
        features_df = (
            self.terms.filter(F.col("feature") != INTERCEPT)
            .select("feature")
            .distinct()
        )
        model_features = [
            row.feature
            for row in collect_config_rows(features_df, "features in the model")
        ]
        scored = materialize(self.score_with_effects(customers))
        recipe_features = self.recipe.features
        means_sql = sql_array(f"avg(effects[{i}])" for i in range(len(recipe_features)))
        means = scored.selectExpr(f"{means_sql} AS _means")

        # A feature outside the recipe has a constant effect, so its contribution is zero.
        centered_effects = {
            name: f"effects[{i}] - _means[{i}]"
            for i, name in enumerate(recipe_features)
        }
        entries_sql = sql_array(
            f"struct({text_literal(name)}, {centered_effects.get(name, '0D')})"
            for name in model_features
        )
        contributions_col = F.expr(
            f"CAST({entries_sql} AS array<struct<feature: string, contribution: double>>)"
        )
        explained = with_parameters(scored, means, []).withColumn(
            "contributions", contributions_col
        )
        return explained.drop("effects", "_means")

    def coefficients(self) -> DataFrame:
        """Return each term's coefficient and odds ratio, per ``spread`` for numeric features."""
        return self.terms.select(
            *self.by,
            "feature",
            F.coalesce("category", F.lit("")).alias("category"),
            F.col("weight").alias("coefficient"),
            F.exp("weight").alias("odds_ratio"),
        )

    def _expanded_terms(self) -> DataFrame:
        """Expand terms to slope-intercept form, folding unknown features into the intercept."""
        is_known = f"array_contains({sql_string_array(self.recipe.features)}, feature)"
        return self.terms.selectExpr(
            *self.by,
            f"if({is_known}, feature, '{INTERCEPT}') AS feature",
            "category",
            "weight / if(spread = 0, 1, spread) AS slope",
            "-slope * center AS at_zero",
            f"slope * (if(feature = '{INTERCEPT}', 1, fill_value) - center) AS if_missing",
        )

    def _lines(self, terms: DataFrame) -> DataFrame:
        """Aggregate terms into one row per model: its intercept and a linear function per feature.

        For a categorical feature, the function's input is the slope of the customer's category.
        """
        is_categorical = (
            f"array_contains({sql_string_array(self.recipe.categorical)}, feature)"
        )
        linear_params_sql = f"""struct(
            if({is_categorical}, 1, sum(slope)) AS slope,
            sum(at_zero) AS at_zero,
            sum(if_missing) AS if_missing
        )"""
        return (
            terms.groupBy(*self.by, "feature")
            .agg(F.expr(f"{linear_params_sql} AS line"))
            .groupBy(*self.by)
            .agg(
                F.expr("map_from_entries(collect_list(struct(feature, line))) AS lines")
            )
            .selectExpr(
                *self.by,
                f"transform({sql_string_array(self.recipe.features)}, name -> lines[name]) AS _lines",
                f"lines['{INTERCEPT}'].if_missing AS _constant",
            )
        )
