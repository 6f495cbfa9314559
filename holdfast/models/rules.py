"""If-then churn rules extracted from the leaves of a shallow, class-balanced decision tree."""

import json
from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast.functions.sql_text import quoted
from holdfast.models.inputs import (
    count_training_rows,
    repartition_deterministically,
    input_vector,
)
from holdfast.models.recipe import Recipe
from holdfast.operators.sampling import with_class_weights
from holdfast.sources.tables import collect_config_rows
from holdfast.sources.workspace import fresh_folder, materialize

RULE_DEPTH = 5

# Number of quantile bins per numeric feature. Splits occur only at bin edges.
_NUM_BINS = 256

_CONDITIONS_SCHEMA = "array<struct<feature: string, op: string, bound: double, categories: array<string>>>"


def learn_rules(
    customers: DataFrame, max_depth: int = RULE_DEPTH, recipe: Recipe = Recipe()
) -> DataFrame:
    """Return each rule's ``conditions`` on the imputed, unscaled features, with customer counts.

    Every customer matches exactly one rule. ``score`` is the rule's class-weighted churn rate.
    """
    spark = customers.sparkSession
    customers = materialize(customers)
    num_rows = count_training_rows(customers)
    preprocessor = replace(recipe, scaling="none").fit_preprocessor(customers)
    weighted = with_class_weights(customers)
    encoded = preprocessor.encode(weighted, ["customer_id", "churn", "weight"])
    examples = materialize(
        repartition_deterministically(encoded, num_rows).select(
            "churn", "weight", input_vector()
        )
    )

    # The variance of a 0/1 label is half its Gini impurity, so a regressor finds the Gini splits.
    # MLlib's classifier would merge sibling leaves of the same class even if their risks differ.
    regressor = DecisionTreeRegressor(
        labelCol="churn",
        weightCol="weight",
        maxDepth=max_depth,
        maxBins=_NUM_BINS,
        seed=recipe.seed,
    )
    regressor.fit(examples).save(model_path := fresh_folder(spark, "rules"))
    nodes_df = spark.read.parquet(f"{model_path}/data")
    nodes = {
        node.id: node
        for node in collect_config_rows(nodes_df, "nodes in a tree of rules")
    }
    is_used = F.col("position").isin(
        [node.split.featureIndex for node in nodes.values()]
    )
    terms = {
        term.position: term
        for term in preprocessor.numbered_terms.filter(is_used).collect()
    }
    rules = list(_iter_leaf_paths(nodes, terms, 0))

    predicates = [
        reduce(and_, map(_condition_to_predicate, rule), F.lit(True)) for rule in rules
    ]
    rule_id = F.coalesce(
        *[F.when(predicate, i) for i, predicate in enumerate(predicates)]
    )
    rule_conditions = F.from_json(
        F.lit(json.dumps(rules)), f"array<{_CONDITIONS_SCHEMA}>"
    )
    return (
        preprocessor.impute(weighted)
        .groupBy(rule_id.alias("rule_id"), "churn", "weight")
        .count()
        .groupBy("rule_id")
        .agg(
            rule_conditions[F.col("rule_id")].alias("conditions"),
            F.sum("count").alias("customers"),
            F.expr("sum(count * churn)").alias("churners"),
            F.expr("sum(count * weight * churn) / sum(count * weight)").alias("score"),
        )
    )


def _iter_leaf_paths(
    nodes: Mapping[int, Row], terms: Mapping[int, Row], node_id: int
) -> Iterator[list[dict]]:
    """Yield the split conditions along each path from the given node to a leaf."""
    node = nodes[node_id]
    if node.leftChild < 0:
        yield []
        return
    term = terms[node.split.featureIndex]
    if term.category is None:
        ops = ("<=", ">")
        operand = {"bound": node.split.leftCategoriesOrThreshold[0]}
    else:
        ops = ("not in", "in")
        operand = {"categories": [term.category]}
    for op, child_id in zip(ops, (node.leftChild, node.rightChild)):
        for subpath in _iter_leaf_paths(nodes, terms, child_id):
            yield [{"feature": term.feature, "op": op, **operand}, *subpath]


def _condition_to_predicate(test: dict) -> Column:
    value = F.col(quoted(test["feature"]))
    if "bound" in test:
        return value > test["bound"] if test["op"] == ">" else value <= test["bound"]
    in_categories = value.cast("string").isin(test["categories"])
    return in_categories if test["op"] == "in" else ~in_categories
