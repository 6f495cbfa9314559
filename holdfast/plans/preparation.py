"""Data preparation jobs: train/test splits, class weights and feature preprocessing.

Preprocessing is fitted on the labelled snapshot and applied to the current customers, as it is at
inference time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.defaults import SEED
from holdfast.operators.drift import compute_psi
from holdfast.operators.preprocessing import Preprocessor
from holdfast.operators.sampling import with_class_weights, with_split
from holdfast.operators.target_encoding import encode_by_churn_rate
from holdfast.plans.inputs import load_labelled_customers, load_training_and_current
from holdfast.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from holdfast.sources.workspace import materialize, result_folder


def stratified_split(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Return a random 80/20 train/test split of the labelled customers, stratified by churn."""
    return stratified_folds(spark, data_dir, seed=seed).drop("fold")


def stratified_folds(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Return the train/test split with training customers assigned to five stratified folds."""
    return with_split(
        load_labelled_customers(spark, data_dir).select("customer_id", "churn"),
        seed=seed,
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance churned and retained customers in training."""
    labels = load_labelled_customers(spark, data_dir).select("customer_id", "churn")
    return with_class_weights(materialize(labels))


def preprocess_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit, save and apply the preprocessor, returning one row per customer and feature."""
    output = output or result_folder(spark, "preprocessing")
    train, current = load_training_and_current(spark, data_dir, FEATURES)
    Preprocessor.fit(train).save(output)
    return Preprocessor.load(spark, output).long_inputs(current, ["customer_id"])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric feature values with the training median."""
    train, current = load_training_and_current(spark, data_dir, NUMERIC_FEATURES)
    return Preprocessor.fit(train, NUMERIC_FEATURES).impute(current)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the imputed numeric features using the training mean and standard deviation."""
    train, current = load_training_and_current(spark, data_dir, NUMERIC_FEATURES)
    return Preprocessor.fit(train, NUMERIC_FEATURES).transform(current)


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the imputed numeric features so the training range maps to [0, 1], without clipping."""
    train, current = load_training_and_current(spark, data_dir, NUMERIC_FEATURES)
    return Preprocessor.fit(train, NUMERIC_FEATURES, scaling="min_max").transform(
        current
    )


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical feature values with the training mode."""
    train, current = load_training_and_current(spark, data_dir, CATEGORICAL_FEATURES)
    return Preprocessor.fit(train, CATEGORICAL_FEATURES).impute(current)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot vector ``width`` and the ``active`` indices for each customer."""
    train, current = load_training_and_current(spark, data_dir, CATEGORICAL_FEATURES)
    encoded = Preprocessor.fit(train, CATEGORICAL_FEATURES).encode(
        current, ["customer_id"]
    )
    return encoded.select(
        "customer_id", "width", F.array_compact("categories").alias("active")
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each category as its smoothed churn rate in the training data."""
    return encode_by_churn_rate(
        *load_training_and_current(spark, data_dir, CATEGORICAL_FEATURES)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between training and current data."""
    return compute_psi(*load_training_and_current(spark, data_dir, FEATURES))
