"""DuckDB reference queries for independently validating model selection from stored scores."""

from holdfast.plans.evaluation_sql import AVERAGE_PRECISION_SUM, build_curve_query

_VALID_FOLD_SCORES = """(
    SELECT * FROM fold_scores WHERE fold BETWEEN 0 AND 4 AND churn IN (0, 1) AND NOT isnan(score)
)"""

LEADERBOARD = f"""
WITH per_fold AS (
    SELECT candidate_id, fold, {AVERAGE_PRECISION_SUM} AS ap
    FROM ({build_curve_query(_VALID_FOLD_SCORES, "candidate_id, fold")}) GROUP BY candidate_id, fold
), means AS (
    SELECT candidate_id, model_family, count(fold)::INTEGER AS folds,
        CASE WHEN count(fold) = 5 THEN avg(ap) END AS mean_ap
    FROM model_candidates LEFT JOIN per_fold USING (candidate_id)
    GROUP BY candidate_id, model_family
)
SELECT *, mean_ap IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY model_family ORDER BY round(mean_ap, 9) DESC NULLS LAST, candidate_id
) AS is_best
FROM means
"""

FAMILY_WINNERS = f"""
SELECT model_family, candidate_id, c_value, n_trees, max_depth, min_split, min_leaf, mean_ap,
    row_number() OVER (ORDER BY round(mean_ap, 9) DESC, model_family) = 1 AS selected
FROM ({LEADERBOARD}) JOIN model_candidates USING (candidate_id, model_family)
WHERE is_best AND model_family IN ('logistic_regression', 'random_forest')
"""
