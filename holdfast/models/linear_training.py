"""Training of class-balanced, L2-regularised linear models and their preprocessing."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from holdfast.models.inputs import count_training_rows, repartition_deterministically
from holdfast.models.linear import INTERCEPT, TERM_COLUMNS, LinearModel
from holdfast.models.newton import Problem
from holdfast.models.objectives import (
    INTERCEPT_INPUT,
    minimise_hinge_loss,
    minimise_in_shared_passes,
    minimise_log_loss,
    minimise_log_losses,
)
from holdfast.models.recipe import Recipe
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.preprocessing import Preprocessor
from holdfast.operators.sampling import with_class_weights
from holdfast.operators.skew import broadcast_if_small
from holdfast.session import run_concurrently
from holdfast.sources.workspace import materialize, measure_size

# Above this count, models are fitted jointly, about JOINT_COEFFICIENTS coefficients per batch.
MAX_SEPARATE_MODELS = 64
JOINT_COEFFICIENTS = 2**20

NO_ABLATION = "none"


def fit_logistic(
    train: DataFrame,
    c_value: float = 1.0,
    recipe: Recipe = Recipe(),
    preprocessor: Preprocessor | None = None,
) -> LinearModel:
    """Fit a logistic regression, its preprocessing and its class weights on the same rows.

    Pass a ``preprocessor`` already fitted on these rows with this recipe to avoid refitting it.
    """
    return _fit(train, minimise_log_loss, c_value, recipe, preprocessor)


def fit_linear_svm(
    train: DataFrame, c_value: float = 1.0, recipe: Recipe = Recipe()
) -> LinearModel:
    """Fit a linear SVM. Its ``log_odds`` is the margin; ``score`` is not a valid probability."""
    return _fit(train, minimise_hinge_loss, c_value, recipe)


def _fit(
    train: DataFrame,
    solver: Callable[..., np.ndarray],
    c_value: float,
    recipe: Recipe,
    preprocessor: Preprocessor | None = None,
) -> LinearModel:
    train = materialize(train)
    num_rows = count_training_rows(train)
    preprocessor = preprocessor or recipe.fit_preprocessor(train)
    encoded = preprocessor.encode(
        with_class_weights(train), ["customer_id", "churn", "weight"]
    )
    num_terms = measure_size(preprocessor.terms).rows
    weights = solver(
        repartition_deterministically(encoded, num_rows), num_rows, num_terms, c_value
    )
    return as_linear_model(preprocessor, weights[:-1], float(weights[-1]), recipe)


def as_linear_model(
    preprocessor: Preprocessor,
    coefficients: np.ndarray,
    intercept: float,
    recipe: Recipe = Recipe(),
) -> LinearModel:
    """Build a ``LinearModel`` by joining fitted coefficients to the preprocessor's terms."""
    spark = preprocessor.terms.sparkSession
    weights_df = spark.createDataFrame(_build_weights_table(coefficients))
    weighted_terms = preprocessor.numbered_terms.join(weights_df, "position")
    intercept_df = spark.range(1).select(
        *_intercept_term(), F.lit(intercept).alias("weight")
    )
    terms = materialize(weighted_terms.select(*TERM_COLUMNS).unionByName(intercept_df))
    return LinearModel(terms, recipe=recipe)


def fit_logistic_ablations(train: DataFrame, recipe: Recipe = Recipe()) -> LinearModel:
    """Fit one logistic regression per ``left_out`` feature, plus a ``NO_ABLATION`` baseline.

    Matches ``fit_logistic``, but preprocesses once and shares data passes across all models.
    """
    spark = train.sparkSession
    train = materialize(train)
    num_rows = count_training_rows(train)
    preprocessor = recipe.fit_preprocessor(train)
    encoded = preprocessor.encode(
        with_class_weights(train), ["customer_id", "churn", "weight"]
    )
    examples = repartition_deterministically(encoded, num_rows).withColumn(
        "group", F.lit(0)
    )
    num_terms = measure_size(preprocessor.terms).rows
    ablations = (NO_ABLATION, *recipe.features)
    position_ranges = preprocessor.numbered_terms.groupBy("feature").agg(
        F.min("position"), F.max("position")
    )
    positions = {
        feature: tuple(range(first, last + 1))
        for feature, first, last in position_ranges.collect()
    }
    problems = [
        Problem(0, num_rows, num_terms, unused=positions.get(name, ()))
        for name in ablations
    ]
    solutions = minimise_in_shared_passes(examples, problems)

    weight_tables = [
        _build_weights_table(weights, left_out=name)
        for name, weights in zip(ablations, solutions)
    ]
    weights_df = spark.createDataFrame(pa.concat_tables(weight_tables))
    intercept_df = spark.range(1).select(
        *_intercept_term(), F.lit(num_terms).alias("position")
    )
    terms = preprocessor.numbered_terms.select(*intercept_df.columns).unionByName(
        intercept_df
    )
    weighted_terms = terms.join(weights_df, "position")
    return LinearModel(
        materialize(weighted_terms.drop("position")), ("left_out",), recipe
    )


def fit_logistic_per_group(
    train: DataFrame,
    by: Sequence[str],
    c_values: Sequence[float] = (1.0,),
    recipe: Recipe = Recipe(),
    preprocessor: Preprocessor | None = None,
) -> LinearModel:
    """Fit the equivalent of ``fit_logistic`` per group and ``c_value``, as one table of models.

    All groups are preprocessed in the same passes. A small number of models also share training
    passes. With many models, each gets a slice of one long sparse vector, so a single distributed
    fit trains them all regardless of group count or skew in group sizes.
    """
    spark = train.sparkSession
    train = materialize(train)
    count_training_rows(train)
    model_keys = [*by, "c_value"]
    c_value_col = F.explode(F.lit(sorted(set(map(float, c_values))))).alias("c_value")
    preprocessor = preprocessor or recipe.fit_preprocessor(train, by)
    term_counts = preprocessor.terms.groupBy(*by).agg(F.count("*").alias("terms"))
    group_sizes = (
        train.groupBy(*by).agg(F.count("*").alias("rows")).join(term_counts, list(by))
    )
    layout = materialize(
        _assign_fit_layout(materialize(group_sizes.select("*", c_value_col)), by)
    )
    layout_lookup = broadcast_if_small(layout)
    passthrough_cols = [*by, "customer_id", "churn", "weight"]
    encoded = preprocessor.encode(with_class_weights(train, by), passthrough_cols)
    solver = (
        _solve_jointly
        if measure_size(layout).rows > MAX_SEPARATE_MODELS
        else _solve_separately
    )
    weight_tables = solver(encoded, layout, by)

    intercepts = layout.select(
        *model_keys, *_intercept_term(), F.col("terms").alias("position")
    )
    input_scale = F.when(F.col("feature") == INTERCEPT, INTERCEPT_INPUT).otherwise(1.0)
    rescale_factor = F.when(F.col("is_joint"), F.col("scale") * input_scale).otherwise(
        1.0
    )
    terms = (
        preprocessor.numbered_terms.select("*", c_value_col)
        .select(*intercepts.columns)
        .unionByName(intercepts)
        .join(layout_lookup, model_keys)
        .withColumn("position", F.col("offset") + F.col("position"))
        .join(
            spark.createDataFrame(pa.concat_tables(weight_tables)),
            ["c_value", "fit", "position"],
        )
        .withColumn("weight", F.col("weight") * rescale_factor)
    )
    return LinearModel(
        materialize(terms.select(*model_keys, *TERM_COLUMNS)), tuple(model_keys), recipe
    )


def _solve_separately(
    encoded: DataFrame, layout: DataFrame, by: Sequence[str]
) -> list[pa.Table]:
    """Solve each group as a separate ``fit``. A group has the same fit ID for every C."""
    models = sorted(layout.select("c_value", "fit", "rows", "terms").collect())
    problems = [
        Problem(fit_id, num_rows, num_terms, c_value)
        for c_value, fit_id, num_rows, num_terms in models
    ]
    group_ids = layout.select(*by, F.col("fit").alias("_group")).distinct()
    with_group_ids = encoded.join(F.broadcast(group_ids), list(by)).drop(*by)
    num_rows = sum({problem.group: problem.rows for problem in problems}.values())
    examples = repartition_deterministically(
        with_group_ids.withColumnRenamed("_group", "group"), num_rows
    )
    return [
        _build_weights_table(
            weights, c_value=problem.c_value, fit=problem.group, is_joint=False
        )
        for problem, weights in zip(
            problems, minimise_in_shared_passes(examples, problems)
        )
    ]


def _solve_jointly(
    encoded: DataFrame, layout: DataFrame, by: Sequence[str]
) -> list[pa.Table]:
    encoded, layout_lookup = materialize(encoded), broadcast_if_small(layout)

    def solve_batch(batch: Row) -> pa.Table:
        models = layout_lookup.filter(
            (F.col("c_value") == batch.c_value) & (F.col("fit") == batch.fit)
        )
        examples = repartition_deterministically(
            encoded.join(models, list(by)), batch.rows
        )
        is_joint = batch.models > 1
        if is_joint:
            weights = minimise_log_losses(examples, batch.models, batch.slots)
        else:
            weights = minimise_log_loss(
                examples, batch.rows, batch.slots - 1, batch.c_value
            )
        return _build_weights_table(
            weights, c_value=batch.c_value, fit=batch.fit, is_joint=is_joint
        )

    batches = layout.groupBy("c_value", "fit").agg(
        F.count("*").alias("models"),
        F.sum("rows").alias("rows"),
        F.max(F.col("offset") + F.col("terms") + 1).alias("slots"),
    )
    return run_concurrently(
        layout.sparkSession,
        [partial(solve_batch, batch) for batch in batches.collect()],
    )


def _assign_fit_layout(models: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign each model a ``fit`` ID, an ``offset`` into that fit's vector and a ``scale``.

    Models with different C never share a fit, because together they converge much more slowly.
    """
    capacity = (
        JOINT_COEFFICIENTS if measure_size(models).rows > MAX_SEPARATE_MODELS else 1
    )
    num_coefficients = F.col("terms") + 1
    start = F.col("end") - num_coefficients
    fit_id = F.floor(start / capacity)
    fit_start = F.min(start).over(Window.partitionBy("c_value", fit_id))
    return with_running_totals(
        models, ["c_value"], [*map(F.col, by)], {"end": num_coefficients}
    ).select(
        *models.columns,
        fit_id.alias("fit"),
        (start - fit_start).cast("int").alias("offset"),
        F.sqrt(F.col("c_value") * F.col("rows")).alias("scale"),
    )


def _build_weights_table(weights: np.ndarray, **constant_cols: object) -> pa.Table:
    columns = {
        name: np.full(len(weights), value) for name, value in constant_cols.items()
    }
    columns |= {"position": np.arange(len(weights)), "weight": weights}
    return pa.table(columns)


def _intercept_term() -> list[Column]:
    return [
        F.lit(INTERCEPT).alias("feature"),
        F.lit(None).cast("string").alias("category"),
        F.lit(1.0).alias("fill_value"),
        F.lit(0.0).alias("center"),
        F.lit(1.0).alias("spread"),
    ]
