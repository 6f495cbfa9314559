"""Feature and preprocessing configuration, saved alongside the model trained with it."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from holdfast.defaults import FOREST_ROWS, SEED
from holdfast.operators.preprocessing import Preprocessor
from holdfast.schema import CATEGORICAL_FEATURES, FEATURES

CATEGORICAL_ENCODINGS = ("one_hot", "target")

NON_FEATURE_COLUMNS = ("customer_id", "churn", "split", "fold")

# Reserved columns added during fitting and scoring, which would overwrite a same-named feature.
_WORKING_COLUMNS = (
    "weight",
    "c_value",
    "left_out",
    "effects",
    "log_odds",
    "score",
    "scores",
)


@dataclass(frozen=True)
class Recipe:
    """Training configuration: feature columns, preprocessing options and forest sample size.

    Features not listed in ``categorical`` are treated as numeric. A forest is trained on a seeded
    sample of at most ``forest_rows`` training customers, stratified by churn, or on all of them
    if that is None. Its preprocessing is always fitted on the full training set.
    """

    features: Sequence[str] = FEATURES
    categorical: Sequence[str] = CATEGORICAL_FEATURES
    scaling: str = "standard"
    encoding: str = "one_hot"
    forest_rows: int | None = FOREST_ROWS
    seed: int = SEED

    def __post_init__(self) -> None:
        if not self.features or set(self.features) & set(NON_FEATURE_COLUMNS):
            raise ValueError(
                f"Expected some features, and none of {', '.join(NON_FEATURE_COLUMNS)}"
            )
        if conflicts := [
            name for name in self.features if name.lower() in _WORKING_COLUMNS
        ]:
            raise ValueError(
                f"Rename the feature {conflicts[0]}; models use that column name"
            )
        if self.encoding not in CATEGORICAL_ENCODINGS:
            raise ValueError(
                f"The encoding must be one of {', '.join(CATEGORICAL_ENCODINGS)}"
            )

    @classmethod
    def of_table(cls, customers: DataFrame, **options: object) -> "Recipe":
        """Create a recipe using every column except the ID, label, split and fold as a feature."""
        return cls(
            tuple(
                name for name in customers.columns if name not in NON_FEATURE_COLUMNS
            ),
            **options,
        )

    def to_json(self) -> str:
        """Serialize the recipe to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Recipe":
        """Deserialize a recipe produced by ``to_json``."""
        fields = json.loads(text)
        return cls(
            **fields
            | {name: tuple(fields[name]) for name in ("features", "categorical")}
        )

    def fit_preprocessor(
        self, train: DataFrame, by: Sequence[str] = ()
    ) -> Preprocessor:
        """Fit imputation, scaling and categorical encoding on the training data."""
        return Preprocessor.fit(
            train,
            self.features,
            categorical=self.categorical,
            by=by,
            scaling=self.scaling,
        )

    def after_target_encoding(self) -> "Recipe":
        """Return the recipe for features already transformed by a ``TargetEncoder``."""
        return replace(self, categorical=(), scaling="none", encoding="one_hot")
