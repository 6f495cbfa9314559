"""DuckDB reference queries that independently validate the Spark segment reports."""

from holdfast.plans.evaluation_sql import (
    AVERAGE_PRECISION_SUM,
    BEST_F1_THRESHOLDS,
    CONFUSION_COUNTS,
    PRECISION_RECALL_F1,
    VALID_SCORES,
    build_curve_query,
)

_KEYS = "model_name, dimension, segment"

SEGMENTED_SCORES = (
    f"(UNPIVOT {VALID_SCORES} ON device_type, city INTO NAME dimension VALUE segment)"
)

SEGMENT_SUPPORT = f"""
SELECT {_KEYS}, count(*) AS support, sum(churn)::BIGINT AS churners, count(*) >= 10 AS reported
FROM {SEGMENTED_SCORES} GROUP BY {_KEYS}
"""

SUBGROUP_REPORT = f"""
SELECT {_KEYS}, threshold, support, pr_auc, {PRECISION_RECALL_F1},
    (row_number() OVER (
        PARTITION BY model_name, dimension ORDER BY round(pr_auc, 9) DESC, segment
    ))::INTEGER AS segment_rank
FROM (
    SELECT {_KEYS}, threshold, count(*) AS support, {CONFUSION_COUNTS}
    FROM {SEGMENTED_SCORES} JOIN {BEST_F1_THRESHOLDS} USING (model_name)
    GROUP BY {_KEYS}, threshold HAVING count(*) >= 10
) JOIN (
    SELECT {_KEYS}, {AVERAGE_PRECISION_SUM} AS pr_auc FROM ({build_curve_query(SEGMENTED_SCORES, _KEYS)})
    GROUP BY {_KEYS}
) USING ({_KEYS})
"""

TOP_BOTTOM_CITIES = f"""
WITH cities AS (
    SELECT model_name, segment AS city, segment_rank AS city_rank, support, pr_auc, precision,
        recall, f1
    FROM ({SUBGROUP_REPORT}) WHERE dimension = 'city'
)
SELECT model_name, 'top' AS side, * EXCLUDE (model_name) FROM cities WHERE city_rank <= 3
UNION ALL
SELECT model_name, 'bottom', * EXCLUDE (model_name) FROM cities
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY city_rank DESC) <= 3
"""

FAIRNESS_GAPS = f"""
SELECT model_name, dimension, metric, count(*)::INTEGER AS segments, min(value) AS lowest,
    max(value) AS highest, max(value) - min(value) AS gap,
    first(segment ORDER BY round(value, 9), segment) AS worst_segment
FROM (UNPIVOT ({SUBGROUP_REPORT}) ON pr_auc, precision, recall, f1 INTO NAME metric VALUE value)
GROUP BY model_name, dimension, metric
"""

CITY_CALIBRATION = f"""
SELECT model_name, city, count(*) AS support, avg(score) AS mean_score, avg(churn) AS churn_share,
    avg(greatest(score, 1 - score)) AS confidence, avg(pow(score - churn, 2)) AS brier
FROM {VALID_SCORES} WHERE city IS NOT NULL GROUP BY model_name, city HAVING count(*) >= 10
"""
