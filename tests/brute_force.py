"""Single-machine reference implementations for testing, written for clarity rather than speed."""

import csv
import re
from datetime import datetime

import numpy as np
import pandas as pd

from holdfast.schema import CATEGORICAL_FEATURES, FEATURES, ORDER_TYPES


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    precisions = [
        labels[scores >= threshold].mean() for threshold in scores[labels == 1]
    ]
    return float(np.mean(precisions)) if precisions else 0.0


def roc_auc(is_positive, scores) -> float:
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores, float)
    pairwise_diffs = scores[is_positive][:, np.newaxis] - scores[~is_positive]
    return float(np.mean((pairwise_diffs > 0) + (pairwise_diffs == 0) / 2))


def design_matrix(
    train: pd.DataFrame, df: pd.DataFrame, features=FEATURES
) -> pd.DataFrame:
    """Build the design matrix for ``df``, with (feature, category) columns and intercept last."""
    columns = {}
    for name in features:
        if name not in CATEGORICAL_FEATURES and train[name].notna().any():
            median = train[name].median()
            imputed = train[name].fillna(median)
            std = imputed.std(ddof=0) or 1
            columns[name, ""] = (df[name].fillna(median) - imputed.mean()) / std
    for name in (name for name in features if name in CATEGORICAL_FEATURES):
        train_values = train[name].dropna()
        for value in sorted(train_values.unique()):
            category = str(value).lower() if name == "is_returning" else value
            is_imputed = df[name].isna() & (value == train_values.mode()[0])
            columns[name, category] = (df[name] == value) | is_imputed
    columns["intercept", ""] = pd.Series(1, df.index)
    return pd.DataFrame(columns).astype(float)


def class_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


def logistic_objective(train: pd.DataFrame, coefficients: np.ndarray) -> float:
    labels = train.churn.to_numpy()
    margin = (2 * labels - 1) * (design_matrix(train, train).to_numpy() @ coefficients)
    return (
        class_weights(labels) @ np.logaddexp(0, -margin)
        + (coefficients[:-1] ** 2).sum() / 2
    )


def logistic_coefficients(train: pd.DataFrame, c_value: float = 1.0) -> np.ndarray:
    X = design_matrix(train, train).to_numpy()
    return minimise_log_loss(X, train.churn.to_numpy(int), c_value)


def minimise_log_loss(
    X: np.ndarray, labels: np.ndarray, c_value: float = 1.0
) -> np.ndarray:
    """Find the exact minimiser by Newton's method. The last column of ``X`` is the intercept."""
    weight = c_value * class_weights(labels)
    penalty = np.append(np.ones(X.shape[1] - 1), 0)
    coefficients = np.zeros(X.shape[1])
    for _ in range(30):
        probability = 1 / (1 + np.exp(-X @ coefficients))
        gradient = X.T @ (weight * (probability - labels)) + penalty * coefficients
        hessian = (X.T * weight * probability * (1 - probability)) @ X + np.diag(
            penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def logistic_scores(
    train: pd.DataFrame, test: pd.DataFrame, c_value: float = 1.0, features=FEATURES
) -> np.ndarray:
    X_train, X_test = (
        design_matrix(train, df, features).to_numpy() for df in (train, test)
    )
    log_odds = X_test @ minimise_log_loss(X_train, train.churn.to_numpy(int), c_value)
    return 1 / (1 + np.exp(-log_odds))


def hinge_lower_bound(
    X: np.ndarray, labels: np.ndarray, num_iterations: int = 50_000
) -> float:
    """Return a lower bound on the SVM primal objective by optimising the dual with SMO."""
    sign = 2.0 * labels - 1
    weights = class_weights(labels)
    kernel = X @ X.T
    lower = np.minimum(0, sign * weights)
    upper = np.maximum(0, sign * weights)
    dual = np.zeros(len(labels))
    gradient = sign.copy()
    for _ in range(num_iterations):
        i = np.where(dual < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(dual > lower + 1e-12, gradient, np.inf).argmin()
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        max_step = min(upper[i] - dual[i], dual[j] - lower[j])
        step = min((gradient[i] - gradient[j]) / curvature, max_step)
        dual[i], dual[j] = dual[i] + step, dual[j] - step
        gradient -= step * (kernel[i] - kernel[j])
    return sign @ dual - dual @ kernel @ dual / 2


def parse_order_line(header: str, line: str) -> tuple | str:
    """Parse a CSV line into typed values, or return its rejection reason."""
    names = [
        {"date": "order_date"}.get(name, name)
        for name in next(csv.reader([header.lower()]))
    ]
    fields, *remaining_rows = csv.reader([line, "next line"])
    if not remaining_rows:
        return "open_quote"
    if len(fields) != len(names):
        return "field_count"
    values, errors = [], set()
    for name, dtype in ORDER_TYPES.items():
        text = fields[names.index(name)] if name in names else ""
        try:
            is_missing = text in (
                "",
                "NA",
                "N/A",
                "n/a",
                "NaN",
                "nan",
                "NULL",
                "null",
                "None",
            )
            values.append(None if is_missing else _parse_value(text, dtype))
        except (KeyError, TypeError, ValueError, OverflowError):
            errors.add(
                {"timestamp_ntz": "bad_date", "boolean": "bad_flag"}.get(
                    dtype, "bad_number"
                )
            )
    ranked_errors = [
        error for error in ("bad_date", "bad_number", "bad_flag") if error in errors
    ]
    return ranked_errors[0] if ranked_errors else tuple(values)


def _parse_value(text: str, dtype: str) -> object:
    if dtype == "timestamp_ntz":
        return datetime.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text)[0]
        )
    if dtype == "double":
        return float(re.fullmatch(r"[-+.0-9eE]+", text)[0])
    if dtype == "bigint":
        return int(np.int64(re.fullmatch(r"[-+0-9]+", text)[0]))
    return {"true": True, "false": False}[text.lower()] if dtype == "boolean" else text


def parse_archive(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Parse the archived CSV files in ``data_dir`` into accepted orders and rejected lines."""
    lines = pd.read_parquet(f"{data_dir}/order_csv_lines.parquet").sort_values(
        "line_no"
    )
    accepted, rejected = [], []
    for file_name, file_lines in lines.groupby("file_name"):
        (_, header), *data_lines = zip(file_lines.line_no, file_lines.line_text)
        for line_no, text in data_lines:
            if text and isinstance(parsed := parse_order_line(header, text), str):
                rejected.append((file_name, line_no, text, parsed))
            elif text:
                accepted.append((file_name, *parsed))
    return accepted, rejected
