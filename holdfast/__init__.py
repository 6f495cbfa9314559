"""Customer-retention analytics on Spark: from orders to churn models, scores and reports."""

__version__ = "0.1.0"
