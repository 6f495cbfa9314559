"""DuckDB reference queries for independently validating scoring with the deployed model."""

from holdfast.plans.snapshots_sql import CURRENT_CUSTOMERS
from holdfast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_TERM_INPUTS = " ".join(
    [f"WHEN '{name}' THEN {name}::DOUBLE" for name in NUMERIC_FEATURES]
    + [
        f"""WHEN '{name}' THEN
            if({name} IS NULL, NULL, ({name}::VARCHAR IS NOT DISTINCT FROM category)::DOUBLE)"""
        for name in CATEGORICAL_FEATURES
    ]
)


def build_scoring_ctes(customers_query: str) -> str:
    """Build the ``scored`` and ``contributions`` CTEs for the rows of ``customers_query``."""
    return f"""
    WITH customers AS MATERIALIZED ({customers_query}),
    effects AS (
        SELECT customer_id, feature, sum(weight * (
            coalesce(CASE feature WHEN 'intercept' THEN 1 {_TERM_INPUTS} END, fill_value) - center
        ) / if(spread = 0, 1, spread)) AS effect
        FROM customers, deployed_model GROUP BY customer_id, feature
    ), scored AS (
        SELECT *, 1 / (1 + exp(least(-log_odds, 700))) AS score FROM customers
        JOIN (SELECT customer_id, sum(effect) AS log_odds FROM effects GROUP BY customer_id)
        USING (customer_id)
    ), contributions AS (
        SELECT customer_id, feature,
            effect - avg(effect) OVER (PARTITION BY feature) AS contribution
        FROM effects WHERE feature <> 'intercept'
    )
    """


_SCORING_CTES = build_scoring_ctes(CURRENT_CUSTOMERS)

CUSTOMER_SCORES = f"""{_SCORING_CTES}
SELECT customer_id, log_odds, score, (score >= 0.35)::INTEGER AS prediction FROM scored
"""

CAMPAIGN_LIST = f"""{_SCORING_CTES}
SELECT customer_id,
    row_number() OVER (ORDER BY round(log_odds, 9) DESC, customer_id) AS campaign_rank,
    score, recency_days, total_spend, city, preferred_category, preferred_device
FROM scored WHERE recency_days < 60 AND score >= 0.35
"""

RISK_TOTALS = f"""{_SCORING_CTES}
SELECT ['city_device', 'city', 'device', 'total'][1 + grouping(place, device)::INTEGER] AS grain,
    coalesce(place, '(all)') AS city, coalesce(device, '(all)') AS preferred_device,
    count(*) AS customers, count(*) FILTER (score >= 0.35) AS flagged,
    sum(score) AS expected_churners, sum(score * total_spend) AS spend_at_risk
FROM (
    SELECT coalesce(city, '(unknown)') AS place, coalesce(preferred_device, '(unknown)') AS device,
        score, total_spend
    FROM scored WHERE recency_days < 60
)
GROUP BY CUBE (place, device) HAVING count(*) > 0
"""

RISK_REASONS = f"""{_SCORING_CTES}
SELECT customer_id, (row_number() OVER (
    PARTITION BY customer_id ORDER BY round(contribution, 9) DESC, feature
))::INTEGER AS reason_rank, feature, contribution
FROM contributions QUALIFY reason_rank <= 3
"""

RANKED_FEATURES = f"""{_SCORING_CTES}
SELECT *, (row_number() OVER (
    ORDER BY round(mean_abs_contribution, 9) DESC, feature
))::INTEGER AS driver_rank
FROM (
    SELECT feature, avg(abs(contribution)) AS mean_abs_contribution,
        avg(contribution) FILTER (score >= 0.35) AS flagged_contribution
    FROM contributions JOIN scored USING (customer_id) GROUP BY feature
)
"""
