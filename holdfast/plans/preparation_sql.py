"""DuckDB reference queries for independently validating the Spark preprocessing jobs."""

from collections.abc import Sequence

from holdfast.plans.labelling_sql import CHURN_LABELS
from holdfast.plans.snapshots_sql import CURRENT_CUSTOMER_FEATURES, CUSTOMER_SNAPSHOT
from holdfast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def _build_select_list(template: str, features: Sequence[str]) -> str:
    return ", ".join(f"{template.format(x=name)} AS {name}" for name in features)


_HAS_TRAIN_VALUES = "(SELECT count(t.{x}) FROM train t) > 0"
_MEDIAN_IMPUTE_EXPR = f"""CASE WHEN {_HAS_TRAIN_VALUES} THEN
    coalesce({{x}}::DOUBLE, (SELECT median(t.{{x}}::DOUBLE) FROM train t)) END"""
_MODE_IMPUTE_EXPR = f"""CASE WHEN {_HAS_TRAIN_VALUES} THEN coalesce({{x}}, (
    SELECT t.{{x}} FROM train t WHERE t.{{x}} IS NOT NULL
    GROUP BY t.{{x}} ORDER BY count(*) DESC, t.{{x}} LIMIT 1)) END"""
_STANDARD_SCALE_EXPR = """({x} - (SELECT avg(t.{x}) FROM filled_train t))
    / (SELECT if(min(t.{x}) = max(t.{x}), 1, stddev_pop(t.{x})) FROM filled_train t)"""
_MIN_MAX_SCALE_EXPR = """({x} - (SELECT min(t.{x}) FROM filled_train t))
    / (SELECT if(min(t.{x}) = max(t.{x}), 1, max(t.{x}) - min(t.{x})) FROM filled_train t)"""


def _unpivot_categories(table: str) -> str:
    return f"""(
        UNPIVOT (SELECT customer_id, {_build_select_list("{x}::VARCHAR", CATEGORICAL_FEATURES)} FROM {table})
        ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME feature VALUE category
    )"""


_PREPROCESSING_CTES = f"""
WITH train AS MATERIALIZED ({CUSTOMER_SNAPSHOT}),
target AS MATERIALIZED ({CURRENT_CUSTOMER_FEATURES}),
filled_train AS MATERIALIZED (SELECT {_build_select_list(_MEDIAN_IMPUTE_EXPR, NUMERIC_FEATURES)} FROM train),
numbers AS (SELECT customer_id, {_build_select_list(_MEDIAN_IMPUTE_EXPR, NUMERIC_FEATURES)} FROM target),
scaled AS (SELECT customer_id, {_build_select_list(_STANDARD_SCALE_EXPR, NUMERIC_FEATURES)} FROM numbers),
categories AS (SELECT customer_id, {_build_select_list(_MODE_IMPUTE_EXPR, CATEGORICAL_FEATURES)} FROM target),
indicators AS (
    SELECT *, (row_number() OVER (
        ORDER BY list_position({list(CATEGORICAL_FEATURES)}, feature), category
    ) - 1)::INTEGER AS number
    FROM (SELECT DISTINCT feature, category FROM {_unpivot_categories("train")})
),
active AS (SELECT * FROM {_unpivot_categories("categories")} JOIN indicators USING (feature, category))
"""

IMPUTED_NUMERIC_FEATURES = f"{_PREPROCESSING_CTES} SELECT * FROM numbers"

IMPUTED_CATEGORICAL_FEATURES = f"{_PREPROCESSING_CTES} SELECT * FROM categories"

STANDARD_SCALED = f"{_PREPROCESSING_CTES} SELECT * FROM scaled"

MIN_MAX_SCALED = f"{_PREPROCESSING_CTES} SELECT customer_id, {_build_select_list(_MIN_MAX_SCALE_EXPR, NUMERIC_FEATURES)} FROM numbers"

ONE_HOT_ENCODED = f"""{_PREPROCESSING_CTES}
SELECT customer_id, (SELECT count(*) FROM indicators)::INTEGER AS width,
    coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS active
FROM target LEFT JOIN active USING (customer_id) GROUP BY customer_id
"""

MODEL_INPUTS = f"""{_PREPROCESSING_CTES}
SELECT customer_id, feature, category, 1::DOUBLE AS value FROM active
UNION ALL
SELECT customer_id, feature, NULL, value
FROM (UNPIVOT scaled ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME feature VALUE value)
"""

_TARGET_ENCODE_EXPR = """(
    SELECT (coalesce(sum(t.churn), 0) + 10 * (SELECT avg(churn) FROM train)) / (count(*) + 10)
    FROM train t WHERE t.{x} = target.{x})"""

TARGET_ENCODED = f"""{_PREPROCESSING_CTES}
SELECT customer_id, {_build_select_list(_TARGET_ENCODE_EXPR, CATEGORICAL_FEATURES)} FROM target
"""

_DECILE_EXPR = " + ".join(
    f"({{x}} > (SELECT quantile_cont(t.{{x}}::DOUBLE, 0.{decile}) FROM train t) + 1e-9)::INTEGER"
    for decile in range(1, 10)
)
_BIN_SHARES = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, before / sum(before) OVER () AS p, after / sum(after) OVER () AS q
    FROM (
        SELECT count(churn) + 0.5::DOUBLE AS before, count(*) - count(churn) + 0.5::DOUBLE AS after
        FROM (
            SELECT {_DECILE_EXPR.format(x=name) if name in NUMERIC_FEATURES else name} AS bin, churn
            FROM (SELECT {name}, churn FROM train UNION ALL SELECT {name}, NULL FROM target)
        ) GROUP BY bin
    )
    """ for name in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES))

STABILITY_INDEXES = f"""{_PREPROCESSING_CTES}
SELECT feature, count(*) AS bins, sum((q - p) * ln(q / p)) AS psi
FROM ({_BIN_SHARES}) GROUP BY feature
"""

BALANCED_CLASS_WEIGHTS = f"""
SELECT customer_id, churn, count(*) OVER ()
    / (count(DISTINCT churn) OVER () * count(*) OVER (PARTITION BY churn)) AS weight
FROM ({CHURN_LABELS})
"""
