"""Training, tuning, persistence and explainability for churn models."""
