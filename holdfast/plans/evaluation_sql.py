"""DuckDB reference queries that independently validate the Spark evaluation reports."""

from holdfast.plans.snapshots_sql import nan_to_null

VALID_SCORES = (
    "(SELECT * FROM holdout_scores WHERE churn IN (0, 1) AND NOT isnan(score))"
)

AVERAGE_PRECISION_SUM = (
    "coalesce(sum(churners / nullif(all_churners, 0) * precision), 0)"
)

CONFUSION_COUNTS = """
    count(*) FILTER (score >= threshold AND churn = 1) AS tp,
    count(*) FILTER (score >= threshold AND churn = 0) AS fp,
    count(*) FILTER (score < threshold AND churn = 1) AS fn,
    count(*) FILTER (score < threshold AND churn = 0) AS tn
"""

PRECISION_RECALL_F1 = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""


def build_curve_query(source: str, by: str) -> str:
    """Build a query for counts, precision and recall at every distinct score in each group."""
    return f"""
    SELECT *, tp / (tp + fp) AS precision, coalesce(tp / nullif(all_churners, 0), 0) AS recall
    FROM (
        SELECT *, (sum(churners) OVER riskier)::BIGINT AS tp,
            (sum(others) OVER riskier)::BIGINT AS fp,
            (sum(churners) OVER (PARTITION BY {by}))::BIGINT AS all_churners,
            (sum(others) OVER (PARTITION BY {by}))::BIGINT AS all_others
        FROM (
            SELECT {by}, score AS threshold, count(*) FILTER (churn = 1) AS churners,
                count(*) FILTER (churn = 0) AS others
            FROM {source} GROUP BY {by}, score
        )
        WINDOW riskier AS (PARTITION BY {by} ORDER BY threshold DESC)
    )
    """


_CURVE = f"({build_curve_query(VALID_SCORES, 'model_name')})"

PR_CURVE = f"""
SELECT model_name, threshold, tp, fp, precision, recall,
    2 * precision * recall / (precision + recall + 1e-8) AS f1
FROM {_CURVE}
"""

ROC_CURVE = f"""
SELECT model_name, threshold, tp / nullif(all_churners, 0) AS tpr, fp / nullif(all_others, 0) AS fpr
FROM {_CURVE}
"""

AVERAGE_PRECISION = f"""
WITH ranked AS (
    SELECT model_name, churn, rank() OVER (PARTITION BY model_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
    FROM {VALID_SCORES}
), rank_sums AS (
    SELECT model_name, count(*) AS support, sum(churn)::DOUBLE AS churners,
        sum(mean_rank * churn) AS rank_sum
    FROM ranked GROUP BY model_name
)
SELECT model_name, support, churners / support AS churn_share, pr_auc,
    (rank_sum - churners * (churners + 1) / 2)
        / nullif(churners * (support - churners), 0) AS roc_auc
FROM rank_sums JOIN (
    SELECT model_name, {AVERAGE_PRECISION_SUM} AS pr_auc FROM {_CURVE} GROUP BY model_name
) USING (model_name)
"""

BEST_F1_THRESHOLDS = f"""(
    SELECT model_name, threshold FROM ({PR_CURVE})
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1
)"""

HOLDOUT_SUMMARY = f"""
SELECT model_name, support, pr_auc, threshold, tp, fp, fn, tn, {PRECISION_RECALL_F1},
    (tp + tn) / support AS accuracy
FROM ({AVERAGE_PRECISION}) JOIN (
    SELECT model_name, threshold, {CONFUSION_COUNTS}
    FROM {VALID_SCORES} JOIN {BEST_F1_THRESHOLDS} USING (model_name) GROUP BY model_name, threshold
) USING (model_name)
"""

FLAGGED_SCORES = f"""
SELECT model_name, customer_id, churn, {nan_to_null("s.score")} AS score, threshold,
    ({nan_to_null("s.score")} >= threshold)::INTEGER AS prediction
FROM holdout_scores s LEFT JOIN {BEST_F1_THRESHOLDS} USING (model_name)
"""

CONFUSION_MATRIX = f"""
SELECT *, {PRECISION_RECALL_F1} FROM (
    SELECT model_name, threshold, {CONFUSION_COUNTS}
    FROM {VALID_SCORES}, unnest([0.35, 0.5]::DOUBLE[]) t(threshold) GROUP BY model_name, threshold
)
"""

CLASSIFICATION_REPORT = f"""
WITH flagged AS (
    SELECT * FROM ({FLAGGED_SCORES}) WHERE churn IN (0, 1) AND score IS NOT NULL
), classes AS (
    SELECT model_name, class::VARCHAR AS entry, {PRECISION_RECALL_F1}, tp + fn AS support FROM (
        SELECT model_name, class, count(*) FILTER (churn = class AND prediction = class) AS tp,
            count(*) FILTER (churn <> class) AS fp, count(*) FILTER (prediction <> class) AS fn
        FROM flagged, unnest([0, 1]) c(class) WHERE class IN (churn, prediction)
        GROUP BY model_name, class
    )
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(precision * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', avg((churn = prediction)::INTEGER) AS share, share, share, count(*)
FROM flagged GROUP BY model_name
"""

PRECISION_TARGET_THRESHOLD = f"""
SELECT model_name, threshold, coalesce(tp + fp, 0) AS flagged,
    coalesce(c.precision, 0) AS precision,
    coalesce(c.recall, 0) AS recall
FROM (SELECT DISTINCT model_name FROM {VALID_SCORES}) LEFT JOIN (
    SELECT * FROM {_CURVE} WHERE 4 * tp >= 3 * (tp + fp)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tp DESC, threshold DESC) = 1
) c USING (model_name)
"""

CAMPAIGN_BUDGET_GAINS = f"""
SELECT model_name, budget_percent::INTEGER AS budget_percent, threshold, tp + fp AS contacted,
    tp AS churners_reached, precision, recall,
    coalesce(precision * (all_churners + all_others) / nullif(all_churners, 0), 0) AS lift
FROM (
    SELECT model_name, score AS threshold, count(*) OVER (PARTITION BY model_name) AS n,
        row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS place
    FROM {VALID_SCORES}
)
JOIN range(10, 101, 10) b(budget_percent) ON place = ceil(n * budget_percent / 100)
JOIN {_CURVE} USING (model_name, threshold)
"""
